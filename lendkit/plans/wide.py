"""The model-comparison ("wide") preparation recipe.

Steps: fill LoanAmount with its truncated mean and six columns with their modes;
add total income and the income-to-loan ratio; drop rows without education; code
seven categories by frequency; then build labelled vectors of seven numbers and six
one-hot blocks.  Fitting brings back only the seven fill values and the category
dictionaries; everything row-wise stays in Spark as literal expressions, and the
fitted preparation can be saved as JVM pipeline stages in front of any classifier.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.functions.derived import income_ratio, total_income
from lendkit.functions.missing import is_missing
from lendkit.operators.encode import code_expr, frequency_labels, one_hot_expr, one_hot_slot_sql
from lendkit.operators.impute import Fill, FillPlan, fit_mean_and_mode_fills
from lendkit.operators.profile import missing_counts
from lendkit.schema import (
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    MODE_COLUMNS,
    WIDE_BLOCK_COLUMNS,
    WIDE_CATEGORY_COLUMNS,
    WIDE_LABEL_COLUMN,
    WIDE_NUMERIC_FEATURES,
)
from lendkit.sqltext import ident

# Order in which a row's still-missing values are reported.
EXAMPLE_INPUTS = WIDE_NUMERIC_FEATURES + WIDE_CATEGORY_COLUMNS


def fit_wide_fills(spark: SparkSession, history: DataFrame) -> FillPlan:
    """The seven fill values: LoanAmount's truncated mean and six modes."""
    return fit_mean_and_mode_fills(history, ["LoanAmount"], MODE_COLUMNS)


def wide_fill_values(spark: SparkSession, fills: FillPlan) -> DataFrame:
    """The fill plan as (column, rule, fill_value text)."""
    rows = [(f.column, f.rule, None if f.value is None else str(f.value)) for f in fills.fills]
    return spark.createDataFrame(rows, "column string, rule string, fill_value string")


def fill_audit(history: DataFrame, fills: FillPlan) -> DataFrame:
    """Missing values per column after the fills, before derived columns or filters."""
    return missing_counts(fills.apply(history))


def add_derived(df: DataFrame) -> DataFrame:
    """Append total_income and ratio (ratio uses the filled LoanAmount)."""
    ti = total_income(F.col("ApplicantIncome"), F.col("CoapplicantIncome"))
    return df.withColumn("total_income", ti).withColumn("ratio", income_ratio(F.col("total_income"), F.col("LoanAmount")))


def clean_history(history: DataFrame, fills: FillPlan) -> DataFrame:
    """Filled history with total_income and ratio, rows without Education dropped."""
    return add_derived(fills.apply(history)).where(F.col("Education").isNotNull())


def complete_condition(df: DataFrame) -> Column:
    """True when no example input is NULL or NaN."""
    return ~reduce(lambda a, b: a | b, [is_missing(df, c) for c in EXAMPLE_INPUTS])


def first_missing(df: DataFrame) -> Column:
    """Name of the first example input still missing, in report order."""
    cases = [(c, is_missing(df, c)) for c in EXAMPLE_INPUTS]
    return reduce(lambda acc, cm: acc.when(cm[1], F.lit(cm[0])), cases[1:], F.when(cases[0][1], F.lit(cases[0][0])))


def slot_names(labels: dict[str, list[str]]) -> list[str]:
    return [f"{c}__slot{i}" for c in WIDE_BLOCK_COLUMNS for i in range(len(labels[c]))]


def feature_sql(labels: dict[str, list[str]]) -> str:
    """Select list of one-hot slot columns and the label code over filled, derived rows."""
    items = []
    for c in WIDE_BLOCK_COLUMNS:
        for i, v in enumerate(labels[c]):
            items.append(f"{one_hot_slot_sql(c, v)} AS {ident(f'{c}__slot{i}')}")
    return ", ".join(items)


@dataclass
class WidePreparation:
    """Fitted wide preparation: fill values and category dictionaries."""

    fills: FillPlan
    labels: dict[str, list[str]]

    def clean(self, history: DataFrame) -> DataFrame:
        return clean_history(history, self.fills)

    def stages(self) -> list:
        """JVM pipeline stages from raw history rows to a ``features`` vector.

        Like the examples, they leave out rows with a value still missing after the fills.
        """
        types = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}
        fill_sql = self.fills.sql_select(HISTORY_COLUMNS, types)
        derived = (
            "CASE WHEN ApplicantIncome IS NOT NULL AND CoapplicantIncome IS NOT NULL AND NOT isnan(CoapplicantIncome) "
            "THEN CAST(ApplicantIncome AS DOUBLE) + CoapplicantIncome END AS total_income"
        )
        complete = " AND ".join(
            [f"{ident(c)} IS NOT NULL" for c in EXAMPLE_INPUTS]
            + [f"NOT isnan(CAST({ident(c)} AS DOUBLE))" for c in WIDE_NUMERIC_FEATURES]
        )
        prep = SQLTransformer(
            statement=(
                f"SELECT * FROM (SELECT *, try_divide(total_income, CAST(LoanAmount AS DOUBLE)) AS ratio, "
                f"{feature_sql(self.labels)} FROM (SELECT {fill_sql}, {derived} FROM __THIS__)) WHERE {complete}"
            )
        )
        assembler = VectorAssembler(inputCols=WIDE_NUMERIC_FEATURES + slot_names(self.labels), outputCol="features")
        return [prep, assembler]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fill values and dictionaries as one row of text."""
        fitted = {"fills": [asdict(f) for f in self.fills.fills], "labels": self.labels}
        spark.createDataFrame([(json.dumps(fitted),)], "preparation string").coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> WidePreparation:
        fitted = json.loads(spark.read.parquet(path).first()["preparation"])
        return WidePreparation(FillPlan([Fill(**f) for f in fitted["fills"]]), fitted["labels"])

    def class_of(self, status: str) -> float:
        """The label of a status; -1 if no training row had it."""
        known = self.labels[WIDE_LABEL_COLUMN]
        return float(known.index(status)) if status in known else -1.0

    def label(self) -> Column:
        return code_expr(WIDE_LABEL_COLUMN, self.labels[WIDE_LABEL_COLUMN])

    def examples(self, clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Labelled feature arrays of cleaned rows with every input present.

        The array is one codegen'd expression built from the same slot definitions
        as the saved pipeline's assembler.  Rows whose label is not in the dictionary
        (possible when the dictionary was fitted on other rows) are left out too.
        """
        complete = clean.where(complete_condition(clean)).withColumn("label", self.label()).where(F.col("label").isNotNull())
        return complete.select("Loan_ID", F.expr(feature_array_sql(self.labels)).alias("features"), "label", *(keep or []))

    def examples_and_rejects(self, clean: DataFrame) -> DataFrame:
        """All cleaned rows in one pass: examples (``complete``), and rejects with the first missing ``field``."""
        complete, features = complete_condition(clean), F.expr(feature_array_sql(self.labels))
        return clean.select(
            "Loan_ID",
            F.when(complete, features).alias("features"),
            F.when(complete, self.label()).alias("label"),
            first_missing(clean).alias("field"),
            complete.alias("complete"),
        )


def feature_array_sql(labels: dict[str, list[str]]) -> str:
    """The wide feature vector of a cleaned row as one SQL array expression."""
    numbers = [f"CAST({ident(c)} AS DOUBLE)" for c in WIDE_NUMERIC_FEATURES]
    slots = [one_hot_slot_sql(c, v) for c in WIDE_BLOCK_COLUMNS for v in labels[c]]
    return "array(" + ", ".join(numbers + slots) + ")"


def fit_wide_preparation(spark: SparkSession, history: DataFrame) -> WidePreparation:
    """Fit fills on the given rows, then dictionaries on their cleaned version."""
    fills = fit_wide_fills(spark, history)
    labels = frequency_labels(clean_history(history, fills), WIDE_CATEGORY_COLUMNS)
    return WidePreparation(fills, labels)


def example_rejects(clean: DataFrame) -> DataFrame:
    """Cleaned rows the examples leave out, with the first value still missing."""
    return clean.where(~complete_condition(clean)).select("Loan_ID", first_missing(clean).alias("field"))


def one_hot_blocks(clean: DataFrame, labels: dict[str, list[str]]) -> DataFrame:
    """Per-row one-hot arrays of the seven categories; NULL value gives a NULL array."""
    return clean.select("Loan_ID", *[one_hot_expr(c, labels[c]).alias(f"{c}_vec") for c in WIDE_CATEGORY_COLUMNS])


def feature_slots(spark: SparkSession, labels: dict[str, list[str]]) -> DataFrame:
    """Meaning of each position of the wide feature vector."""
    rows = [(i, c, None) for i, c in enumerate(WIDE_NUMERIC_FEATURES)]
    for c in WIDE_BLOCK_COLUMNS:
        for v in labels[c]:
            rows.append((len(rows), c, v))
    return spark.createDataFrame(rows, "slot int, source string, category string")
