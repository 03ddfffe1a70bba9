"""Token counts of whole texts, with a shortcut for words that are one token.

Which vocabulary strings encode alone as one token is proved once, before any text is
read.  A text's pre-tokens that are among them count one each; only the others are
merged.  The counts equal the lengths of the tokenizers library's encodings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.llm.byte_bpe import ByteBpe, Remembered, text_parts


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> Callable[[str], int]:
    bpe = ByteBpe(definition)
    merged = Remembered(lambda piece: len(bpe.piece_ids(piece)))

    def count(text: str) -> int:
        total = 0
        for part in text_parts(text):
            pieces = bpe.split(part)
            rest = [p for p in pieces if p not in whole]
            total += len(pieces) - len(rest) + sum(map(merged.__getitem__, rest))
        return total

    return count


def token_count(spark: SparkSession, text: str | Column, definition_path: str) -> Column:
    """Number of tokens of a text column; NULL counts as the empty text, 0 tokens.

    ``definition_path`` is read here; executors get its content and the proved strings,
    both bounded by the vocabulary.
    """
    with open(definition_path, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast((definition, ByteBpe(definition).whole_pieces()))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*shared.value)
        for batch in texts:
            yield batch.map(counter)

    return count(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def count_tokens(
    docs: DataFrame, definition_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and whether these exceed ``limit``.

    Other columns of ``docs`` are left out, so their names can't clash.  Repeated rows are
    counted each; a NULL or empty text has 0 bytes and 0 tokens; an empty table gives none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, text, definition_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
