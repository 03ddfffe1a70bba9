"""The approval ("compact") recipe and the approval forest.

Steps: fixed fills for dependents, education, self-employment, area and status;
exact-mean fills for applicant income, loan amount and credit history; codes by
sorted value for five categories; seven numeric features in model order and the
status code as label.  The fitted recipe is a pair of JVM stages (a SQLTransformer
holding fill values and dictionaries as literals, and a VectorAssembler), so the
saved approval model carries its preparation and scores batches and streams alike.
Codes are plain numbers without category metadata, so trees treat them as ordered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.operators.binning import bin_values, bundle_equal_rows, nearest_value
from lendkit.operators.encode import code_sql, sorted_dictionary
from lendkit.operators.impute import Fill, FillPlan, constant_fill, fit_mean_fill
from lendkit.operators.partitioning import spread_for_training
from lendkit.operators.profile import missing_counts
from lendkit.schema import (
    COMPACT_CODED_COLUMNS,
    COMPACT_CONSTANT_FILLS,
    COMPACT_DROPPED_COLUMNS,
    COMPACT_FEATURES,
    COMPACT_MEAN_COLUMNS,
    HISTORY_COLUMNS,
)
from lendkit.sqltext import ident, literal

LABEL_COLUMN = "Loan_Status"
APPROVED = "Y"

# Model input column of each feature slot: codes get a suffix, numbers keep their name.
FEATURE_INPUTS = [f"{c}_code" if c in COMPACT_CODED_COLUMNS else c for c, _ in COMPACT_FEATURES]


def fit_compact_fills(history: DataFrame) -> FillPlan:
    """Five fixed fills, then exact means of three numeric columns over the given rows."""
    return constant_fill(COMPACT_CONSTANT_FILLS) + fit_mean_fill(history, COMPACT_MEAN_COLUMNS, truncate=False)


def filled_history(history: DataFrame, fills: FillPlan) -> DataFrame:
    """Filled rows with the recipe's unused columns dropped (Loan_ID kept as a key)."""
    dropped = [c for c in COMPACT_DROPPED_COLUMNS if c != "Loan_ID"]
    return fills.apply(history).drop(*dropped)


def fill_audit(history: DataFrame, fills: FillPlan) -> DataFrame:
    """Missing values left in each kept column after the fills."""
    kept = filled_history(history, fills).drop("Loan_ID")
    return missing_counts(kept)


def dictionaries(filled: DataFrame) -> DataFrame:
    """(column, value, code, rows) of the five coded columns, codes by sorted value."""
    return sorted_dictionary(filled, COMPACT_CODED_COLUMNS)


@dataclass
class CompactPreparation:
    """Fitted approval recipe: fill plan and sorted dictionaries."""

    fills: FillPlan
    labels: dict[str, list[str]]

    def _select_sql(self) -> str:
        plan = self.fills.by_column()
        items = []
        for c in HISTORY_COLUMNS:
            f = plan.get(c)
            if c in COMPACT_MEAN_COLUMNS:
                fill = literal(float(f.value)) if f is not None and f.value is not None else "CAST(NULL AS DOUBLE)"
                items.append(f"coalesce(CAST({ident(c)} AS DOUBLE), {fill}) AS {ident(c)}")
            elif c in COMPACT_CODED_COLUMNS:
                filled = f"coalesce({ident(c)}, {literal(f.value)})" if f is not None else ident(c)
                items.append(f"{filled} AS {ident(c)}")
            elif c == "Loan_ID":
                items.append(ident(c))
        inner = ", ".join(items)
        codes = ", ".join(f"{self._code_sql(c)} AS {ident(c + '_code')}" for c in COMPACT_CODED_COLUMNS)
        return f"SELECT *, {codes} FROM (SELECT {inner} FROM __THIS__)"

    def _code_sql(self, column: str) -> str:
        """The code of a category; a feature's unknown value comes after all known ones."""
        code = code_sql(column, self.labels[column])
        return code if column == LABEL_COLUMN else f"coalesce({code}, {literal(float(len(self.labels[column])))})"

    def prep_stage(self) -> SQLTransformer:
        return SQLTransformer(statement=self._select_sql())

    def assembler(self) -> VectorAssembler:
        return VectorAssembler(inputCols=FEATURE_INPUTS, outputCol="features")

    def label_labels(self) -> list[str]:
        return self.labels[LABEL_COLUMN]

    def examples(self, history: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Loan_ID, seven-number feature array and label code of every row."""
        prepared = self.prep_stage().transform(history)
        return prepared.select(
            "Loan_ID",
            F.array(*[F.col(c).cast("double") for c in FEATURE_INPUTS]).alias("features"),
            F.col(f"{LABEL_COLUMN}_code").alias("label"),
            *(keep or []),
        )


def fit_compact_preparation(history: DataFrame) -> CompactPreparation:
    """Fit the recipe in one scan: three means and five sorted dictionaries.

    A ``GROUPING SETS`` aggregation over the constant-filled categories has one set per
    coded column (its distinct values) plus the empty set, whose row carries the means.
    """
    coded = list(COMPACT_CONSTANT_FILLS)
    base = history.select(
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in COMPACT_CONSTANT_FILLS.items()],
        *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in COMPACT_MEAN_COLUMNS],
    )
    full = (1 << len(coded)) - 1
    column_of = {full - (1 << (len(coded) - 1 - i)): c for i, c in enumerate(coded)}
    grouped = base.groupingSets([[F.col(c)] for c in coded] + [[]], *[F.col(c) for c in coded]).agg(
        F.grouping_id().alias("gid"), *[F.avg(c).alias(f"mean_{c}") for c in COMPACT_MEAN_COLUMNS]
    )
    labels: dict[str, list[str]] = {c: [] for c in coded}
    means: dict[str, float | None] = dict.fromkeys(COMPACT_MEAN_COLUMNS)
    for r in grouped.collect():
        if r["gid"] == full:
            means = {c: r[f"mean_{c}"] for c in COMPACT_MEAN_COLUMNS}
        else:
            labels[column_of[r["gid"]]].append(r[column_of[r["gid"]]])
    fills = constant_fill(COMPACT_CONSTANT_FILLS) + FillPlan([Fill(c, "mean", means[c], as_double=True) for c in COMPACT_MEAN_COLUMNS])
    return CompactPreparation(fills, {c: sorted(values) for c, values in labels.items()})


#: Bins into which the forest sorts the values of a feature.
FOREST_BINS = 32
#: Rows from which the forest learns one by one; of more, those with equal bins are bundled.
SINGLE_ROWS = 300_000


def approval_forest(seed: int = 42, max_depth: int = 30, num_trees: int = 20) -> RandomForestClassifier:
    """20 fully grown trees trying 2 of the 7 features per split."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxBins=FOREST_BINS,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="2",
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=512,
    )


@dataclass
class ApprovalModel:
    """The fitted approval pipeline and the label dictionary that decodes its classes."""

    pipeline: PipelineModel
    label_values: list[str]

    @property
    def approved_index(self) -> int:
        return self.label_values.index(APPROVED) if APPROVED in self.label_values else -1

    def score_stages(self) -> PipelineModel:
        """Assembler and forest only: input columns are the seven coded features."""
        return PipelineModel(self.pipeline.stages[1:])

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(i, v) for i, v in enumerate(self.label_values)], "code int, value string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{path}/label_values")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ApprovalModel":
        pipeline = PipelineModel.load(f"{path}/pipeline")
        labels = [r["value"] for r in spark.read.parquet(f"{path}/label_values").orderBy("code").collect()]
        return ApprovalModel(pipeline, labels)


def fit_approval_model(
    history: DataFrame, seed: int = 42, max_depth: int = 30, single_rows: int = SINGLE_ROWS
) -> tuple[ApprovalModel, DataFrame]:
    """Fit the recipe and the forest on every row.

    Of more than ``single_rows`` rows, those that the forest can't tell apart are bundled, which
    keeps its work and its trees within bounds.  Returns the model and its training examples.
    """
    prep, training = _training_rows(history, single_rows)
    kept = training.persist(StorageLevel.MEMORY_AND_DISK)  # the forest reads its examples several times
    try:
        return _fit_forest(prep, kept, seed, max_depth), training
    finally:
        kept.unpersist()


def fit_approval_models(
    history: DataFrame, depths: list[int], seed: int = 42, single_rows: int = SINGLE_ROWS
) -> dict[int, ApprovalModel]:
    """``fit_approval_model`` for several depths, with one preparation and one copy of the training rows."""
    prep, training = _training_rows(history, single_rows)
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {depth: _fit_forest(prep, training, seed, depth) for depth in depths}
    finally:
        training.unpersist()


def _training_rows(history: DataFrame, single_rows: int) -> tuple[CompactPreparation, DataFrame]:
    prep = fit_compact_preparation(history)
    coded = prep.prep_stage().transform(history).withColumn("label", F.col(f"{LABEL_COLUMN}_code"))
    rows = history.count()
    if rows <= single_rows:
        spread = spread_for_training(coded, ["Loan_ID", *FEATURE_INPUTS, "label"]).withColumn("weight", F.lit(1.0))
        return prep, prep.assembler().transform(spread)
    few = {f"{c}_code" for c in COMPACT_CODED_COLUMNS if len(prep.labels[c]) < FOREST_BINS}
    values = bin_values(coded, [c for c in FEATURE_INPUTS if c not in few], FOREST_BINS)
    binned = coded.select(*(nearest_value(c, values.get(c, [])).alias(c) for c in FEATURE_INPUTS), "label")
    return prep, prep.assembler().transform(bundle_equal_rows(binned, -(-rows // single_rows), rows))


def _fit_forest(prep: CompactPreparation, training: DataFrame, seed: int, max_depth: int) -> ApprovalModel:
    forest = approval_forest(seed=seed, max_depth=max_depth).fit(training)
    return ApprovalModel(PipelineModel([prep.prep_stage(), prep.assembler(), forest]), prep.label_labels())


def approval_probability(model: ApprovalModel, scored: DataFrame) -> DataFrame:
    """Adds ``approval_probability``: the forest's probability of the approved class."""
    idx = model.approved_index
    prob = vector_to_array("probability")[idx] if idx >= 0 else F.lit(0.0)
    return scored.withColumn("approval_probability", prob)
