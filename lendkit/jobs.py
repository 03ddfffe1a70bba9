"""Entry points: one function per report, each taking ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet`` (``loan_history``,
``history_text``, ``applications``).  Every job reads whole tables and returns a
DataFrame; jobs whose recipe writes tables or models put them in a new folder under
the session's checkpoint folder (see ``lendkit.session``) and return what they wrote.
"""

from __future__ import annotations

import hashlib
from datetime import datetime
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.functions.derived import income_ratio, total_income
from lendkit.functions.missing import missing_flags
from lendkit.functions.split import key_bucket, split_side
from lendkit.operators import profile
from lendkit.operators.encode import dictionary_labels, frequency_dictionary, join_codes
from lendkit.operators.evaluate import roc_auc, roc_auc_binned
from lendkit.operators.impute import constant_fill, fit_mean_fill, fit_mode_fill
from lendkit.operators.relational import drop_incomplete, filter_equals, preview
from lendkit.plans import approval_review, challenge, compact, comparison, decisions, growing_fills, model_versions, precedents, wide
from lendkit.plans.counter_offers import counter_offers as offers_to_rejected
from lendkit.plans.matched import matched_outcomes
from lendkit.plans.merged import merge_histories
from lendkit.schema import COMPACT_CONSTANT_FILLS, COMPACT_MEAN_COLUMNS, HISTORY_COLUMNS, MODE_COLUMNS, WIDE_CATEGORY_COLUMNS
from lendkit.session import checkpoint_dir, new_work_dir
from lendkit.sources import applications as apps
from lendkit.sources import history_text as text
from lendkit.sources.csv import read_csv, read_text_csv
from lendkit.sources.tables import read_applications, read_history_text, read_loan_history, table_path
from lendkit.streaming import applications as streams



def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loan_history(spark, table_path(data_dir, "loan_history"))


def _on_side(side: str) -> Column:
    """True for past applications on that side of the keyed split."""
    return split_side(key_bucket(F.col("Loan_ID"))) == side


def _history_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history_text(spark, table_path(data_dir, "history_text"))


def _parsed_text(spark: SparkSession, data_dir: str) -> str:
    """Parse the text history once into a work folder; returns the folder."""
    path = new_work_dir(spark, "history_text_load")
    text.write_parsed_history(_history_text(spark, data_dir), path)
    return path


def _loaded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.read_loaded_history(spark, _parsed_text(spark, data_dir))


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_applications(spark, table_path(data_dir, "applications"))


# ---------------------------------------------------------------- loan history: rows


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past applications with gender, marital status, dependents, education and self-employment present."""
    return drop_incomplete(_history(spark, data_dir), ["Gender", "Married", "Dependents", "Education", "Self_Employed"])


def graduate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past applications whose Education is exactly 'Graduate'."""
    return filter_equals(_history(spark, data_dir), "Education", "Graduate")


def missing_flags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-value missing flags of every past application."""
    return missing_flags(_history(spark, data_dir))


def total_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant plus co-applicant income of every past application, without fills."""
    h = _history(spark, data_dir)
    return h.select("Loan_ID", "ApplicantIncome", "CoapplicantIncome", total_income(F.col("ApplicantIncome"), F.col("CoapplicantIncome")).alias("total_income"))


def income_loan_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household income over the loan amount, after the truncated-mean amount fill."""
    h = _history(spark, data_dir)
    filled = fit_mean_fill(h, ["LoanAmount"], truncate=True).apply(h)
    ti = total_income(F.col("ApplicantIncome"), F.col("CoapplicantIncome"))
    return filled.select("Loan_ID", ti.alias("total_income"), "LoanAmount").withColumn(
        "ratio", income_ratio(F.col("total_income"), F.col("LoanAmount"))
    )


def loan_amount_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing loan amounts filled with the mean amount truncated to a whole number."""
    h = _history(spark, data_dir)
    return fit_mean_fill(h, ["LoanAmount"], truncate=True).apply(h)


def mean_fill_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, amount and credit history as doubles, gaps filled with exact means."""
    h = _history(spark, data_dir)
    return fit_mean_fill(h, COMPACT_MEAN_COLUMNS, truncate=False).apply(h)


def mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six columns' gaps filled with their most frequent present value."""
    h = _history(spark, data_dir)
    return fit_mode_fill(spark, h, MODE_COLUMNS).apply(h)


def constant_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval recipe's fixed fills for dependents, education, self-employment, area and status."""
    return constant_fill(COMPACT_CONSTANT_FILLS).apply(_history(spark, data_dir))


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test side of every past application from a hash of its id."""
    h = _history(spark, data_dir)
    bucket = key_bucket(F.col("Loan_ID"))
    return h.select("Loan_ID", bucket.alias("bucket")).withColumn("split", split_side(F.col("bucket")))


# ---------------------------------------------------------------- loan history: profiles


def education_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of 'Graduate' and 'Not Graduate' applications; shows a 5-row preview."""
    h = _history(spark, data_dir)
    preview(h, 5, order_by=["Loan_ID", *(c for c in h.columns if c != "Loan_ID")]).show(truncate=False)
    return profile.category_shares(h, "Education", ["Graduate", "Not Graduate"])


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the present loan amounts, applicant incomes and credit histories."""
    return profile.column_means(
        _history(spark, data_dir),
        ["LoanAmount", "ApplicantIncome", "Credit_History"],
        ["loan_amount_mean", "applicant_income_mean", "credit_history_mean"],
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value (NULL included) of the six mode-filled columns."""
    return profile.value_counts(_history(spark, data_dir), MODE_COLUMNS).select("column", "value", "rows")


def max_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest value group of each mode-filled column."""
    return profile.max_frequency(profile.value_counts(_history(spark, data_dir), MODE_COLUMNS))


def most_frequent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value groups tied for the largest count in each mode-filled column."""
    return profile.most_frequent_groups(profile.value_counts(_history(spark, data_dir), MODE_COLUMNS))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent present value of each mode-filled column, ties to the smallest."""
    return profile.column_modes(spark, profile.value_counts(_history(spark, data_dir), MODE_COLUMNS), MODE_COLUMNS)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the loan history."""
    return profile.missing_counts(_history(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent values of each mode-filled column, ranked."""
    return profile.top_values(profile.value_counts(_history(spark, data_dir), MODE_COLUMNS), 20)


def approval_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval share of past applications by property area, education and credit history."""
    return profile.approval_rates(_history(spark, data_dir), ["Property_Area", "Education", "Credit_History"])


def loan_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan_IDs on more than one past application, with versions and the fields that differ."""
    return profile.repeated_keys(_history(spark, data_dir), "Loan_ID")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of the loan history in a total order."""
    return preview(_history(spark, data_dir), 5)


# ---------------------------------------------------------------- wide recipe


def wide_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fill values the wide recipe learns."""
    return wide.wide_fill_values(spark, wide.fit_wide_fills(spark, _history(spark, data_dir)))


def wide_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column after the wide recipe's fills."""
    h = _history(spark, data_dir)
    return wide.fill_audit(h, wide.fit_wide_fills(spark, h))


def wide_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled history with total income and ratio; writes it with its fill values and audit."""
    h = _history(spark, data_dir)
    fills = wide.fit_wide_fills(spark, h)
    out = new_work_dir(spark, "wide_clean_history")
    wide.wide_fill_values(spark, fills).coalesce(1).write.parquet(f"{out}/fill_values")
    wide.fill_audit(h, fills).coalesce(1).write.parquet(f"{out}/fill_audit")
    wide.clean_history(h, fills).write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def _clean(spark: SparkSession, data_dir: str):
    h = _history(spark, data_dir)
    prep = wide.fit_wide_preparation(spark, h)
    return prep, prep.clean(h)


def frequency_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes by frequency over the cleaned history."""
    h = _history(spark, data_dir)
    clean = wide.clean_history(h, wide.fit_wide_fills(spark, h))
    return frequency_dictionary(clean, WIDE_CATEGORY_COLUMNS)


def coded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes by frequency of every cleaned past application, however many values a column has."""
    _, clean = _clean_fills_only(spark, data_dir)
    path = new_work_dir(spark, "frequency_dictionaries")
    frequency_dictionary(clean, WIDE_CATEGORY_COLUMNS).write.parquet(path)
    coded = join_codes(clean.select("Loan_ID", *WIDE_CATEGORY_COLUMNS), spark.read.parquet(path), WIDE_CATEGORY_COLUMNS)
    return coded.select("Loan_ID", *(f"{c}_code" for c in WIDE_CATEGORY_COLUMNS))


def one_hot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays of the seven coded categories for every cleaned row."""
    prep, clean = _clean(spark, data_dir)
    return wide.one_hot_blocks(clean, prep.labels)


def wide_feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meaning of each slot of the wide feature vector."""
    prep, _ = _clean(spark, data_dir)
    return wide.feature_slots(spark, prep.labels)


def wide_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled wide feature arrays; writes them, the rows set aside and the dictionaries.

    The history is read three times: for the fill values, for the dictionaries, and to write
    the examples and, in a folder of their own, the rows set aside.
    """
    h = _history(spark, data_dir)
    fills = wide.fit_wide_fills(spark, h)
    clean = wide.clean_history(h, fills)
    out = new_work_dir(spark, "wide_training_examples")
    frequency_dictionary(clean, WIDE_CATEGORY_COLUMNS).write.parquet(f"{out}/dictionaries")
    prep = wide.WidePreparation(fills, dictionary_labels(spark.read.parquet(f"{out}/dictionaries"), WIDE_CATEGORY_COLUMNS))
    wide.feature_slots(spark, prep.labels).coalesce(1).write.parquet(f"{out}/feature_slots")
    prep.examples_and_rejects(clean).write.partitionBy("complete").parquet(f"{out}/examples")
    return spark.read.parquet(f"{out}/examples").where("complete = 'true'").select("Loan_ID", "features", "label")


def wide_examples_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows the wide examples leave out, with the first missing field."""
    _, clean = _clean(spark, data_dir)
    return wide.example_rejects(clean)


def ratio_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the income-to-loan ratio ranking approvals over rejections."""
    _, clean = _clean_fills_only(spark, data_dir)
    return roc_auc(clean, "ratio", F.when(F.col("Loan_Status") == "Y", 1.0).when(F.col("Loan_Status") == "N", 0.0))


def ratio_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the ratio from at most 1000 score groups."""
    _, clean = _clean_fills_only(spark, data_dir)
    return roc_auc_binned(clean, "ratio", F.when(F.col("Loan_Status") == "Y", 1.0).when(F.col("Loan_Status") == "N", 0.0))


def _clean_fills_only(spark: SparkSession, data_dir: str):
    h = _history(spark, data_dir)
    fills = wide.fit_wide_fills(spark, h)
    return fills, wide.clean_history(h, fills)


# ---------------------------------------------------------------- model comparison


def _comparison(spark: SparkSession, data_dir: str, names: list[str]):
    """The named models, each fitted once per history and saved like the approval model."""
    key = _input_fingerprint(spark, table_path(data_dir, "loan_history"))
    work = f"{checkpoint_dir(spark).rstrip('/')}/lendkit/model_comparison-{key}-seed42"
    if _exists(spark, f"{work}/preparation/_SUCCESS"):
        split = comparison.load_split(spark, work)
    else:
        split = comparison.prepare_split(spark, _history(spark, data_dir), work)
    missing = [n for n in names if not _exists(spark, f"{work}/models/{n}-complete/_SUCCESS")]
    fitted = comparison.fit_models(split, missing) if missing else comparison.FittedComparison(split, {})
    for n in missing:
        fitted.save(n, f"{work}/models/{n}")
        spark.range(1).write.mode("overwrite").parquet(f"{work}/models/{n}-complete")
    saved = {n: PipelineModel.load(f"{work}/models/{n}").stages[-1] for n in names if n not in missing}
    models = fitted.models | saved
    return comparison.FittedComparison(split, {n: models[n] for n in names})


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area of four classifiers on one stored keyed split."""
    fitted = _comparison(spark, data_dir, comparison.MODEL_NAMES)
    return comparison.model_areas(fitted).select("model", "auc_pct")


def _fit_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    fitted = _comparison(spark, data_dir, [name])
    train, test = (F.lit(n).cast("long") for n in fitted.split.sizes())
    return comparison.model_areas(fitted).select("model", train.alias("train_rows"), test.alias("test_rows"), "auc_pct")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the training side; held-out ROC area."""
    return _fit_one(spark, data_dir, "logistic_regression")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the training side; held-out ROC area."""
    return _fit_one(spark, data_dir, "random_forest")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single decision tree on the training side; held-out ROC area."""
    return _fit_one(spark, data_dir, "decision_tree")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the training side; held-out ROC area."""
    return _fit_one(spark, data_dir, "boosted_trees")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and class of each compared model for every held-out example."""
    return comparison.holdout_predictions(_comparison(spark, data_dir, comparison.MODEL_NAMES))


def model_group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past and predicted approvals by gender and marital status under each compared model."""
    return comparison.group_outcomes(_comparison(spark, data_dir, comparison.MODEL_NAMES))


def challenge_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any compared model ranks held-out applications better than the approval forest does."""
    fitted = _comparison(spark, data_dir, comparison.MODEL_NAMES)
    history = _history(spark, data_dir).where(_on_side("train"))
    forest, _ = compact.fit_approval_model(history)
    scores = challenge.scores_beside_forest(fitted, forest, compact.fit_compact_preparation(history).labels)
    scores = scores.checkpoint()
    columns = "model string, auc_pct double, forest_auc_pct double, gain double, low double, high double, verdict string"
    return spark.createDataFrame(challenge.compare_areas(scores, comparison.MODEL_NAMES, challenge.FOREST), columns)


# ---------------------------------------------------------------- raw text history


def history_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history from the text export; writes it and quarantines unparsable rows."""
    return text.read_loaded_history(spark, _parsed_text(spark, data_dir))


def history_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text rows the typed load sets aside, with the failing field and its text."""
    return text.read_rejected_history(spark, _parsed_text(spark, data_dir))


def na_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each missing-value token per column of the text export."""
    return text.na_token_counts(_history_text(spark, data_dir))


def csv_column_types(spark: SparkSession, csv_path: str) -> DataFrame:
    """Type that the CSV reader infers for each column of a headed CSV export."""
    types = [(f.name, f.dataType.simpleString()) for f in read_csv(spark, csv_path).schema]
    return spark.createDataFrame(types, "column string, inferred_type string")


def clean_csv_history(spark: SparkSession, csv_path: str) -> DataFrame:
    """The cleaned history of headed CSV files; writes it and the rows that don't parse."""
    out = new_work_dir(spark, "clean_csv_history")
    text.write_parsed_history(read_text_csv(spark, csv_path, HISTORY_COLUMNS), f"{out}/load")
    h = text.read_loaded_history(spark, f"{out}/load")
    wide.clean_history(h, wide.fit_wide_fills(spark, h)).write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports of past applications in standard spellings, exact repeats once; writes the table."""
    out = new_work_dir(spark, "merged_history")
    merge_histories(_history(spark, data_dir), _loaded_text(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def matched_gender_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past approvals of women beside those of the men most like them, by position."""
    return matched_outcomes(merged_history(spark, data_dir))


# ---------------------------------------------------------------- compact recipe


def compact_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approval recipe's five constant and three mean fills."""
    return compact.fit_compact_fills(_loaded_text(spark, data_dir)).to_frame(spark)


def compact_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values left in each kept column after the approval recipe's fills."""
    h = _loaded_text(spark, data_dir)
    return compact.fill_audit(h, compact.fit_compact_fills(h))


def compact_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of the approval recipe, by sorted value."""
    h = _loaded_text(spark, data_dir)
    return compact.dictionaries(compact.filled_history(h, compact.fit_compact_fills(h)))


def compact_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-number approval examples; writes them with the fill values and dictionaries."""
    h = _loaded_text(spark, data_dir)
    prep = compact.fit_compact_preparation(h)
    out = new_work_dir(spark, "compact_training_examples")
    prep.fills.to_frame(spark).coalesce(1).write.parquet(f"{out}/fill_values")
    compact.dictionaries(compact.filled_history(h, prep.fills)).coalesce(1).write.parquet(f"{out}/dictionaries")
    prep.examples(h).write.parquet(f"{out}/examples")
    return spark.read.parquet(f"{out}/examples")


def _input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of a table's files (count, sizes, modification times, names), without reading them."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    row = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").cast("string").alias("latest"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("names"),
    ).first()
    text = "|".join(str(v) for v in row)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _saved_approval_model(spark: SparkSession, data_dir: str, side: str | None = None) -> str:
    """The saved approval model for this history, fitted and saved on first use.

    The model folder is named by a digest of the history files and the forest's
    settings, under the session's checkpoint folder, so every decision job of a
    session uses one saved model and a changed history gets a new one.  The history
    is parsed only to fit.  A marker written last tells a whole model from a half one.
    With ``side``, the model learns from that side of the keyed split only.
    """
    key = _input_fingerprint(spark, table_path(data_dir, "history_text"))
    path = f"{checkpoint_dir(spark).rstrip('/')}/lendkit/approval_model-{key}-seed42-depth30-trees20{f'-{side}' if side else ''}"
    if not _exists(spark, f"{path}-complete/_SUCCESS"):
        history = _loaded_text(spark, data_dir)
        model, _ = compact.fit_approval_model(history.where(_on_side(side)) if side else history)
        model.save(path)
        spark.range(1).write.mode("overwrite").parquet(f"{path}-complete")
    return path


def approval_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the approval forest on all examples; report its training ROC area."""
    path, history = _saved_approval_model(spark, data_dir), _loaded_text(spark, data_dir)
    reloaded = compact.ApprovalModel.load(spark, path)
    scored = compact.approval_probability(reloaded, reloaded.pipeline.transform(history))
    label = (F.col("Loan_Status_code") == F.lit(float(reloaded.approved_index))).cast("double")
    auc = roc_auc(scored, "approval_probability", label)
    rows = history.count()
    return auc.select(
        F.lit(rows).cast("bigint").alias("training_rows"),
        F.lit(20).alias("trees"),
        F.lit(30).alias("max_depth"),
        F.col("auc_pct").alias("train_auc_pct"),
    )


def _split_approval_model(spark: SparkSession, data_dir: str) -> tuple[compact.ApprovalModel, DataFrame]:
    """The saved model of the training side, and the history of both sides."""
    model = compact.ApprovalModel.load(spark, _saved_approval_model(spark, data_dir, "train"))
    return model, _loaded_text(spark, data_dir)


def approval_forest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area of the approval forest on a keyed split of the text history.

    Fill values, dictionaries and the forest are fitted on training rows only.
    """
    model, h = _split_approval_model(spark, data_dir)
    auc = roc_auc(approval_review.judged_history(model, h.where(_on_side("test"))), "approval_probability", "past_approval")
    sizes = h.agg(F.count_if(_on_side("train")).alias("a"), F.count_if(_on_side("test")).alias("b")).first()
    return auc.select(
        F.lit(sizes["a"]).cast("bigint").alias("train_rows"), F.lit(sizes["b"]).cast("bigint").alias("test_rows"), "auc_pct"
    )


def tune_approval_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated quality and size of the approval forest by depth; saves a forest of the best depth apart."""
    h = _loaded_text(spark, data_dir)
    found = approval_review.tune_depth(h, [5, 10, 20, 30])
    best = next(r["max_depth"] for r in found if r["best"])
    model, _ = compact.fit_approval_model(h, max_depth=best)
    model.save(new_work_dir(spark, f"tuned_approval_model-depth{best}"))
    return spark.createDataFrame(found, "max_depth int, auc_pct double, nodes double, best boolean")


def approval_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the approval forest's held-out quality rests on each of its seven inputs."""
    model, h = _split_approval_model(spark, data_dir)
    found = approval_review.input_importance(model, h.where(_on_side("test")))
    return spark.createDataFrame(found, "input string, auc_pct double, shuffled_auc_pct double, auc_drop double, rank int")


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out past applications that each cut-off of the approval probability grants and refuses."""
    model, h = _split_approval_model(spark, data_dir)
    return approval_review.cutoff_outcomes(approval_review.judged_history(model, h.where(_on_side("test"))))


def growing_history_fills(spark: SparkSession, files: list[tuple[int, DataFrame]]) -> DataFrame:
    """The wide recipe's fill values after the arrival of each history file, with the values they rest on.

    ``files`` are numbers and rows in the order of arrival; each file is read once.
    """
    out = new_work_dir(spark, "growing_history_fills")
    for number, rows in files:
        growing_fills.count_file(rows, number, f"{out}/counts")
        growing_fills.current_fills(spark, f"{out}/counts").coalesce(1).write.parquet(f"{out}/fills/file={number}")
    return spark.read.parquet(f"{out}/fills").select("file", "column", "present", "fill_value")


# ---------------------------------------------------------------- applications


def application_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed inputs, validity and first failing reason of every application."""
    return apps.validate_applications(_applications(spark, data_dir))


def application_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable applications per failing field and cause."""
    return apps.unusable_reasons(apps.validate_applications(_applications(spark, data_dir)))


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approval model's seven inputs of each usable application."""
    return apps.application_features(apps.validate_applications(_applications(spark, data_dir)))


def application_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How comparable past applications of each usable new application ended."""
    return precedents.application_precedents(_history(spark, data_dir), apps.validate_applications(_applications(spark, data_dir)))


def application_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input of new applications has moved from the approval model's history."""
    h = _loaded_text(spark, data_dir)
    return precedents.input_drift(h, compact.fit_compact_preparation(h).labels, application_features(spark, data_dir))


def decide_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every application with the saved approval model; rows filed by decision."""
    path = _saved_approval_model(spark, data_dir)
    model = compact.ApprovalModel.load(spark, path)
    out = new_work_dir(spark, "decisions")
    decisions.write_decisions(decisions.decide_applications(model, _applications(spark, data_dir)), out)
    return decisions.read_decisions(spark, out)


def counter_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest smaller loan that the saved approval model grants to each rejected application."""
    model = compact.ApprovalModel.load(spark, _saved_approval_model(spark, data_dir))
    return offers_to_rejected(model, _applications(spark, data_dir))


def file_daily_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions filed by day of submission; days with posts that came later were run again."""
    model = compact.ApprovalModel.load(spark, _saved_approval_model(spark, data_dir))
    table = new_work_dir(spark, "daily_decisions")
    decisions.file_posts_by_day(model, _applications(spark, data_dir), table)
    return spark.read.parquet(table).select("day", *decisions.DECISION_COLUMNS, "run")


def decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per decision under the saved approval model."""
    return decisions.decision_counts(decide_applications(spark, data_dir))


def decision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily applications and share per decision, by submission date, under the saved model."""
    path = _saved_approval_model(spark, data_dir)
    model = compact.ApprovalModel.load(spark, path)
    posts = _applications(spark, data_dir).dropDuplicates(["application_id"])
    return decisions.decision_drift(decisions.decide(model, posts, keep=["submitted_at"]))


def _application_files(data_dir: str) -> str:
    """The applications table as a pattern, which a stream can read as one file or as a folder of files."""
    return f"{data_dir.rstrip('/')}/{{applications.parquet}}"


def parse_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the applications table read as a stream; returns the sink's rows."""
    work = new_work_dir(spark, "application_stream")
    q = streams.start_validation_stream(spark, _application_files(data_dir), f"{work}/validated", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/validated").select(*apps.VALIDATION_COLUMNS)


def decide_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide the applications table read as a stream with a model loaded once."""
    path = _saved_approval_model(spark, data_dir)
    model = compact.ApprovalModel.load(spark, path)
    work = new_work_dir(spark, "decision_stream")
    q = streams.start_decision_stream(spark, model, _application_files(data_dir), f"{work}/decisions", f"{work}/checkpoint")
    q.awaitTermination()
    return decisions.read_decisions(spark, f"{work}/decisions")


def decide_with_growing_history(
    spark: SparkSession, data_dir: str, deliveries: list[tuple[datetime, DataFrame]]
) -> DataFrame:
    """Decide the applications as a stream, each with the newest model whose history had arrived before it.

    ``deliveries`` are the arrival times and raw text rows of the history's parts.  After each, a
    model is fitted on all rows so far and published under the next version.
    """
    work, parts = new_work_dir(spark, "growing_history"), []
    for version, (arrived_at, rows) in enumerate(deliveries, 1):
        text.write_parsed_history(rows, f"{work}/history/{version}")
        parts.append(text.read_loaded_history(spark, f"{work}/history/{version}"))
        model, _ = compact.fit_approval_model(reduce(DataFrame.unionByName, parts))
        model_versions.publish(spark, model, f"{work}/models", version, arrived_at)
    q = streams.start_versioned_decision_stream(
        spark, f"{work}/models", _application_files(data_dir), f"{work}/decisions", f"{work}/checkpoint"
    )
    q.awaitTermination()
    return streams.read_versioned_decisions(spark, f"{work}/decisions")
