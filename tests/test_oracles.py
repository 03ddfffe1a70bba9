"""Every deterministic report equals its DuckDB statement, on regular and odd tables."""

import pytest

from conftest import data_root
from compare import assert_same
from lendkit import jobs
from lendkit.oracles import ORACLE_SQL

JOBS = {
    "complete_rows": jobs.complete_rows,
    "graduate_rows": jobs.graduate_rows,
    "missing_flags": jobs.missing_flags_report,
    "total_income": jobs.total_income_report,
    "income_loan_ratio": jobs.income_loan_ratio,
    "loan_amount_mean_fill": jobs.loan_amount_mean_fill,
    "mean_fill_fractional": jobs.mean_fill_fractional,
    "mode_fill": jobs.mode_fill,
    "constant_fill": jobs.constant_fill_report,
    "wide_fill_values": jobs.wide_fill_values,
    "wide_fill_audit": jobs.wide_fill_audit,
    "compact_fill_audit": jobs.compact_fill_audit,
    "frequency_dictionaries": jobs.frequency_dictionaries,
    "one_hot_blocks": jobs.one_hot_blocks,
    "wide_feature_slots": jobs.wide_feature_slots,
    "compact_dictionaries": jobs.compact_dictionaries,
    "compact_fill_values": jobs.compact_fill_values,
    "keyed_split": jobs.keyed_split,
    "application_reject_reasons": jobs.application_reject_reasons,
    "parse_application_stream": jobs.parse_application_stream,
    "education_profile": jobs.education_profile,
    "wide_clean_history": jobs.wide_clean_history,
    "wide_training_examples": jobs.wide_training_examples,
    "history_text_load": jobs.history_text_load,
    "compact_training_examples": jobs.compact_training_examples,
    "application_validation": jobs.application_validation,
    "ratio_auc": jobs.ratio_auc,
    "wide_examples_rejects": jobs.wide_examples_rejects,
    "application_features": jobs.application_features,
    "column_means": jobs.column_means,
    "value_counts": jobs.value_counts,
    "max_frequency": jobs.max_frequency,
    "most_frequent_groups": jobs.most_frequent_groups,
    "column_modes": jobs.column_modes,
    "missing_counts": jobs.missing_counts,
    "top_values": jobs.top_values,
    "preview_rows": jobs.preview_rows,
    "na_token_counts": jobs.na_token_counts,
    "history_text_rejects": jobs.history_text_rejects,
    "approval_rate_by_segment": jobs.approval_rate_by_segment,
    "loan_id_repeats": jobs.loan_id_repeats,
}


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_statement(spark, name, dataset):
    data_dir = f"{data_root()}/{dataset}"
    assert_same(JOBS[name](spark, data_dir), data_dir, ORACLE_SQL[name])
