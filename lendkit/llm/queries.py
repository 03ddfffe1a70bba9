"""Reports over the tables ``documents``, ``embeddings`` and ``pages``.

Each function takes the session and the folder of the tables, applies one operator of this
subpackage to its whole table and returns the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendkit.llm.byte_bpe import default_definition
from lendkit.llm.embeddings import link_near_duplicates
from lendkit.llm.language_id import identify_languages
from lendkit.llm.mixing import mix_sources
from lendkit.llm.neighbours import with_next_text
from lendkit.llm.packing import pack_documents
from lendkit.llm.passages import remove_repeated_passages
from lendkit.llm.quality import held_out_fifth, learn_quality, score_quality
from lendkit.llm.secrets import FORMS, find_secrets, labelled_strings, learn_characters
from lendkit.llm.simhash import group_near_duplicates
from lendkit.llm.storage import checkpointed
from lendkit.llm.token_counts import count_tokens
from lendkit.llm.version_sketch import compare_versions, fingerprint_versions, likeness, sketch_text
from lendkit.llm.warc import read_archives, write_archives
from lendkit.session import new_work_dir
from lendkit.sources.tables import table_path

#: Tokens up to which a document counts as short.
TOKEN_LIMIT = 512
#: Weights of the sources in code-point order, repeating, and the words of the mix for each word.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_EPOCHS = 1.5
#: Score from which a document counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_count(text: str) -> Column:
    """Number of words, which end at ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    return count_tokens(_table(spark, data_dir, "documents"), default_definition(), TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens, with a checksum of their ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), default_definition())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def held_out_quarter(id_col: str) -> Column:
    """True for the quarter of all ids that models are tested on, never trained."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not held out."""
    return identify_languages(_table(spark, data_dir, "documents"), held_out_quarter("doc_id"))


def source_schedule(docs: DataFrame) -> DataFrame:
    """A constant weight for each source: the weights repeat over the sources in code-point order."""
    sources = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return sources.select("source", F.lit(0.0).alias("at"), F.get(weights, place % len(SOURCE_WEIGHTS)).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, in training order."""
    docs = _table(spark, data_dir, "documents")
    sizes = checkpointed(docs.select("doc_id", "source", word_count("text").alias("size")))
    mixed = mix_sources(sizes, source_schedule(sizes), MIX_EPOCHS)
    return mixed.select("row.doc_id", "row.size", "source_size", "target", "taken", "uses")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and return what reading them back gives."""
    folder = new_work_dir(spark, "archives")
    pages = _table(spark, data_dir, "pages")
    write_archives(pages, folder)
    page_id = lambda urn: F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    return read_archives(spark, folder).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
        "problem",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of documents with close fingerprints."""
    return group_near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def edited_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness.

    The edited version ends with the beginning of the next document instead of the
    document's last third.
    """
    docs = with_next_text(_table(spark, data_dir, "documents"))
    chars, changed = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.left("text", chars - changed), F.left("next_text", changed))
    versions = fingerprint_versions(docs.withColumn("edited", edited), ["text", "edited", "next_text"])
    of = lambda other: (F.col("text_digests"), F.col(f"{other}_digests"))
    between = lambda other: compare_versions(*of(other), F.col("text_sketch"), F.col(f"{other}_sketch"))
    compared = versions.select("*", between("edited").alias("to_edited"), between("next_text").alias("to_next"))
    return compared.select(
        "doc_id",
        chars.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketch_text(F.col("text_sketch")).alias("fingerprint"),
        sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(*of("edited"), F.col("to_edited")).alias("near_edited"),
        likeness(*of("next_text"), F.col("to_next")).alias("near_next"),
    )


def secret_ratios(docs: DataFrame, sample_rows: int = 20_000) -> list[float]:
    """Character ratios learned from the strings of about ``sample_rows`` documents at most."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    return learn_characters(labelled_strings(docs.sample(share, seed=1)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of the known forms, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = find_secrets(docs, secret_ratios(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in FORMS),
        F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to near duplicates with its label, and their group."""
    return link_near_duplicates(_table(spark, data_dir, "embeddings"), least_cosine=0.93)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that no earlier document has in the same 13-word passage."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"), window=13)
    return kept.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from the labelled documents that are not held out."""
    docs, held_out = _table(spark, data_dir, "documents"), held_out_fifth("doc_id")
    scored = score_quality(docs, learn_quality(docs.where(~held_out), _table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
