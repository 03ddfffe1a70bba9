"""Six hand-worked history rows through both preparation recipes."""

import pytest

from lendkit.plans import compact, wide
from lendkit.schema import HISTORY_SCHEMA

# Invented rows; every value below can be checked by hand.
ROWS = [
    ("LN1", "Male", "Yes", "0", "Graduate", "No", 5000, 0.0, 100, 360, 1, "Urban", "Y"),
    ("LN2", "Male", "No", "1", "Graduate", "No", 3000, 1500.0, 150, 360, 1, "Rural", "N"),
    ("LN3", "Female", "Yes", "0", "Not Graduate", "Yes", 2500, 120.0, None, 180, 0, "Semiurban", "N"),
    ("LN4", None, "No", "3+", "Graduate", None, 6000, 2000.0, 200, None, 1, "Urban", "Y"),
    ("LN5", "Male", None, None, "Graduate", "No", 4000, 500.5, None, 360, None, "Semiurban", "Y"),
    ("LN6", "Female", None, "2", None, "No", 3500, 0.0, 77, 360, 1, "Urban", "Y"),
]


@pytest.fixture
def history(spark):
    return spark.createDataFrame(ROWS, HISTORY_SCHEMA)


def test_wide_fill_values(spark, history):
    fills = {f.column: f.value for f in wide.fit_wide_fills(spark, history).fills}
    assert fills == {
        "LoanAmount": 131,
        "Loan_Amount_Term": 360,
        "Gender": "Male",
        "Married": "No",
        "Dependents": "0",
        "Self_Employed": "No",
        "Credit_History": 1,
    }


def test_wide_dictionaries_and_vector(spark, history):
    prep = wide.fit_wide_preparation(spark, history)
    assert prep.labels == {
        "Gender": ["Male", "Female"],
        "Married": ["No", "Yes"],
        "Dependents": ["0", "1", "3+"],
        "Education": ["Graduate", "Not Graduate"],
        "Self_Employed": ["No", "Yes"],
        "Property_Area": ["Semiurban", "Urban", "Rural"],
        "Loan_Status": ["Y", "N"],
    }
    clean = prep.clean(history)
    assert sorted(r.Loan_ID for r in clean.collect()) == ["LN1", "LN2", "LN3", "LN4", "LN5"]
    ex = {r.Loan_ID: r for r in prep.examples(clean).collect()}
    assert ex["LN3"].label == 1.0
    assert ex["LN3"].features == [2500, 120, 131, 180, 0, 2620, 20, 0, 1, 0, 1, 1, 0, 0, 0, 1, 0, 1, 1, 0, 0]
    assert all(len(r.features) == 21 for r in ex.values())


def test_wide_pipeline_stages_give_the_same_vectors(spark, history):
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    prep = wide.fit_wide_preparation(spark, history)
    direct = {r.Loan_ID: r.features for r in prep.examples(prep.clean(history)).collect()}
    staged = PipelineModel(prep.stages()).transform(history.where("Loan_ID IN ('LN1', 'LN2', 'LN3')"))
    for r in staged.select("Loan_ID", vector_to_array("features").alias("f")).collect():
        assert r.f == direct[r.Loan_ID]


def test_compact_examples(history):
    prep = compact.fit_compact_preparation(history)
    got = {r.Loan_ID: (r.features, r.label) for r in prep.examples(history).collect()}
    assert got == {
        "LN1": ([0, 5000, 100, 1, 0, 0, 2], 1.0),
        "LN2": ([1, 3000, 150, 1, 0, 0, 0], 0.0),
        "LN3": ([0, 2500, 131.75, 0, 1, 1, 1], 0.0),
        "LN4": ([3, 6000, 200, 1, 0, 0, 2], 1.0),
        "LN5": ([0, 4000, 131.75, 0.8, 0, 0, 1], 1.0),
        "LN6": ([2, 3500, 77, 1, 1, 0, 2], 1.0),
    }


def test_compact_features_carry_no_category_metadata(history):
    prep = compact.fit_compact_preparation(history)
    out = prep.assembler().transform(prep.prep_stage().transform(history))
    assert "ml_attr" not in out.schema["features"].metadata or "nominal" not in str(out.schema["features"].metadata)


def test_missing_counts_of_the_rows(history):
    from lendkit.operators.profile import missing_counts

    got = {r.column: r.missing for r in missing_counts(history).collect()}
    assert got["Married"] == 2 and got["LoanAmount"] == 2
    assert got["Gender"] == got["Dependents"] == got["Education"] == got["Self_Employed"] == 1
    assert got["Loan_Amount_Term"] == got["Credit_History"] == 1
    assert got["ApplicantIncome"] == got["Property_Area"] == 0
