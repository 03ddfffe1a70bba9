"""From raw documents to packed training sequences, in stages that each write a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.llm.byte_bpe import default_definition
from lendkit.llm.language_id import UNKNOWN, language_of, learn_profiles
from lendkit.llm.mixing import uses_in_order
from lendkit.llm.packing import pack_documents
from lendkit.llm.queries import MIX_EPOCHS, held_out_quarter, secret_ratios, source_schedule, word_count
from lendkit.llm.secrets import redact, secret_spans
from lendkit.llm.simhash import group_near_duplicates
from lendkit.session import new_work_dir
from lendkit.sources.tables import table_path


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; the others' ``lang`` becomes the predicted language.

    Without labelled rows to learn from, the others keep their ``lang``.  Repeated rows and those
    with a NULL id are judged by their texts like all others.
    """
    profiles = learn_profiles(docs.where(~held_out_quarter("doc_id")), "text", "lang", rows_per_language=2_000)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang = language_of(spark, F.col("text"), profiles)["lang"]
    return docs.withColumn("lang", lang).where(F.col("lang") != UNKNOWN)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with a NULL id are all kept.  Of rows that repeat an id, only the smallest counts.
    """
    repeated = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        smallest = docs.join(repeated.hint("merge"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
        docs = docs.join(repeated.hint("merge"), "doc_id", "left_anti").select(docs.columns).unionByName(smallest.select("row.*"))
    groups = group_near_duplicates(docs, shingle_words=3, max_bits=3)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every row stays, also with a NULL text or id."""
    text = redact(F.col("text"), F.col("_secrets"))
    found = secret_spans(docs, secret_ratios(docs)).withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents until the sources have their weights, in training order.

    Documents stay whole: the last one of a source is used if that comes nearer to its target.
    """
    sized = docs.withColumn("_words", word_count("text"))
    mixed = uses_in_order(sized, source_schedule(docs), MIX_EPOCHS, size_col="_words")
    whole = F.col("use.words") * 2 >= F.col("row._words")
    return mixed.where(whole).select("row.*").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences.

    A NULL text is an end token alone; repeated rows are packed each.
    """
    return pack_documents(docs, default_definition())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", remove_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before it wrote."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
