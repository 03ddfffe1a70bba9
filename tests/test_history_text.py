"""The typed load of the text history on rows the test builds, odd ones included."""

from lendkit.schema import HISTORY_TEXT_SCHEMA
from lendkit.sources.history_text import (
    history_text_rejects,
    load_history_text,
    na_token_counts,
    read_loaded_history,
    read_rejected_history,
    write_parsed_history,
)


def row(i, ai="3000", co="0.0", la="120", term="360", ch="1.0", gender="Male"):
    return (f"LN{i}", gender, "Yes", "0", "Graduate", "No", ai, co, la, term, ch, "Urban", "Y")


# Invented export rows with tokens, spaces and unparsable numbers.
ROWS = [
    row(1),
    row(2, ai=" 2750 ", term="360.0", ch=" 1 "),
    row(3, ai="NA", co="nan", la="", term="N/A", ch="null"),
    row(4, ai="12,500"),
    row(5, co="approx 4000", ai="4OOO"),
    row(6, la="?"),
    row(7, term="3000000000"),
    row(8, ch="1.5"),
    row(9, ai="1e3", co="-1.5e2"),
    row(10, gender="  NULL "),
    row(11, gender=None, ai=None),
    row(4, ai="12,500"),
]


def test_load_and_rejects_account_for_every_row(spark):
    raw = spark.createDataFrame(ROWS, HISTORY_TEXT_SCHEMA)
    loaded = {r.Loan_ID: r for r in load_history_text(raw).collect()}
    rejects = sorted((r.Loan_ID, r.field, r.value) for r in history_text_rejects(raw).collect())
    assert sorted(loaded) == ["LN1", "LN10", "LN11", "LN2", "LN3", "LN9"]
    assert rejects == [
        ("LN4", "ApplicantIncome", "12,500"),
        ("LN4", "ApplicantIncome", "12,500"),
        ("LN5", "ApplicantIncome", "4OOO"),
        ("LN6", "LoanAmount", "?"),
        ("LN7", "Loan_Amount_Term", "3000000000"),
        ("LN8", "Credit_History", "1.5"),
    ]
    assert (loaded["LN2"].ApplicantIncome, loaded["LN2"].Loan_Amount_Term, loaded["LN2"].Credit_History) == (2750, 360, 1)
    r3 = loaded["LN3"]
    assert (r3.ApplicantIncome, r3.CoapplicantIncome, r3.LoanAmount, r3.Loan_Amount_Term, r3.Credit_History) == (None,) * 5
    assert (loaded["LN9"].ApplicantIncome, loaded["LN9"].CoapplicantIncome) == (1000, -150.0)
    assert loaded["LN10"].Gender is None and loaded["LN11"].Gender is None


def test_written_parse_equals_in_memory_load(spark, scratch):
    raw = spark.createDataFrame(ROWS, HISTORY_TEXT_SCHEMA)
    write_parsed_history(raw, f"{scratch}/parsed")
    assert sorted(map(tuple, read_loaded_history(spark, f"{scratch}/parsed").collect())) == sorted(
        map(tuple, load_history_text(raw).collect())
    )
    assert read_rejected_history(spark, f"{scratch}/parsed").count() == 6


def test_token_counts(spark):
    raw = spark.createDataFrame(ROWS, HISTORY_TEXT_SCHEMA)
    got = {(r.column, r.token): r.rows for r in na_token_counts(raw).collect()}
    assert got[("ApplicantIncome", "NA")] == 1
    assert got[("Gender", "NULL")] == 1
    assert got[("Gender", None)] == 1
    assert ("LoanAmount", "?") not in got
    assert all(v > 0 for v in got.values())


def test_csv_gives_the_same_clean_history(spark, scratch):
    from conftest import data_root
    from lendkit import jobs
    from lendkit.plans import wide
    from lendkit.sources.tables import read_history_text

    raw = read_history_text(spark, f"{data_root()}/odd/history_text.parquet")
    turned = raw.select(*reversed(raw.columns)).repartition(3)
    turned.write.options(header=True, escape='"').csv(f"{scratch}/csv")
    loaded = load_history_text(raw)
    expected = wide.clean_history(loaded, wide.fit_wide_fills(spark, loaded))
    found = jobs.clean_csv_history(spark, f"{scratch}/csv")
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0
    types = {r["column"]: r.inferred_type for r in jobs.csv_column_types(spark, f"{scratch}/csv").collect()}
    assert types["Loan_ID"] == "string" and len(types) == 13


def test_load_jobs_account_for_every_raw_row(spark):
    from conftest import data_root
    from lendkit import jobs
    from lendkit.sources.tables import read_history_text

    for dataset in ("sf0.001", "odd"):
        data_dir = f"{data_root()}/{dataset}"
        raw = read_history_text(spark, f"{data_dir}/history_text.parquet").count()
        loaded = jobs.history_text_load(spark, data_dir).count()
        rejected = jobs.history_text_rejects(spark, data_dir).count()
        assert loaded + rejected == raw
        assert rejected > 0
