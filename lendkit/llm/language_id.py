"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams.  A text's own most frequent
n-grams are compared with each profile: every n-gram adds the distance between its two
ranks, or the profile's length if the profile lacks it.  The nearest profile wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: N-grams of a profile and of a text that are ranked.
RANKS = 400
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
#: Characters counted at once, to bound the memory of a very long text.
PART_CHARS = 1_000_000
_SPACE = 32


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of 1 to 3 characters within a text's words, packed as numbers, and their counts.

    Words are runs of letters, lower-cased, and count with a space at either end.
    """
    words = f" {_NO_LETTERS.sub(' ', text.lower())} "
    found, counted = [], []
    for start in range(0, len(words), PART_CHARS):
        part = words[start : start + PART_CHARS + 2]
        code = np.frombuffer(f"{part}  ".encode("utf-32-le"), "<u4").astype(np.int64)
        size = min(len(part), PART_CHARS)
        a, b, c = code[:size], code[1 : size + 1], code[2 : size + 2]
        pairs, inside = a | b << 21, b != _SPACE
        grams = [a[a != _SPACE], pairs[inside | (a != _SPACE)], (pairs | c << 42)[inside]]
        keys, counts = np.unique(np.concatenate(grams), return_counts=True)
        found.append(keys)
        counted.append(counts)
    if len(found) == 1:
        return found[0], counted[0]
    keys, place = np.unique(np.concatenate(found), return_inverse=True)
    return keys, np.bincount(place, np.concatenate(counted)).astype(np.int64)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def learn_profiles(labelled: DataFrame, text_col: str, lang_col: str, rows_per_language: int) -> dict[str, list[int]]:
    """Each language's ``RANKS`` most frequent n-grams, from about ``rows_per_language`` rows of it at most.

    Rows without text or language teach nothing.  The languages and their profiles are the
    only data that the driver gets.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, rows_per_language / n) for lang, n in sizes.items()}
    if not shares:
        return {}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                keys, counts = gram_counts(" ".join(texts))
                columns = [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    grams = rows.sampleBy("lang", shares, seed=1).mapInArrow(counted, "lang string, gram long, n long")
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(frequent))
    profiles = {lang: [] for lang in sorted(shares)}
    for row in ranked.where(F.col("rank") <= RANKS).orderBy("lang", "rank").collect():
        profiles[row["lang"]].append(row["gram"])
    return profiles


class Profiles:
    """Profiles as a table of ranks, for fast comparison."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for i, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and the text's likeness to its profile, from 0 to 1."""
        if not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        keys, counts = gram_counts(text)
        top = keys[np.lexsort((keys, -counts))[:RANKS]]
        place = np.searchsorted(self.grams, top)
        place[(place < len(self.grams)) & (self.grams[np.minimum(place, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[place]
        apart = np.where(ranks < 0, RANKS, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (RANKS * len(top))


def language_of(spark: SparkSession, text: str | Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    A text that is NULL or has no letter gets ``und`` and 0, as does every text if no
    profile was learned.  Languages at equal distance: the first in code-point order.
    """
    shared = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Profiles(shared.value)
        for batch in texts:
            yield pd.DataFrame([known.predict(t) for t in batch], columns=["lang", "score"])

    return predicted(text)


def identify_languages(
    docs: DataFrame, held_out: Column, rows_per_language: int = 2_000, id_col: str = "doc_id", text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Learn from the labelled rows that are not ``held_out`` and predict every row's language.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``; other columns are left out
    and repeated rows are predicted each.  An empty table gives no row.
    """
    profiles = learn_profiles(docs.where(~held_out), text_col, lang_col, rows_per_language)
    found = language_of(docs.sparkSession, F.col(text_col), profiles)
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
