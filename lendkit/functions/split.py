"""Repeatable keyed split: a row's side depends only on its key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket in [0, buckets) from the first 8 hex digits of md5('<seed>:' || key).

    The digits are read as an unsigned 32-bit integer, so the bucket is the same on
    every partitioning, order and run, and rows sharing a key share a bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % F.lit(buckets)).cast("int")


def split_side(bucket: Column, train_below: int = 70) -> Column:
    """'train' for buckets below the threshold, else 'test'."""
    return F.when(bucket < F.lit(train_below), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df, weights=(0.7, 0.3), key: str | None = None, seed: int = 42):
    """Split rows into (train, test) of about the given shares.

    With a key the side comes from ``key_bucket`` of that column, so the split is the
    same on every partitioning and run and rows sharing a key stay together.  Without
    a key it is Spark's seeded ``randomSplit``, which can move when the partitioning does.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    cut = round(100 * weights[0] / sum(weights))
    bucket = key_bucket(F.col(key), seed=seed)
    return df.where(bucket < F.lit(cut)), df.where(bucket >= F.lit(cut))
