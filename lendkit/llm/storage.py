"""Cutting a plan's lineage with a reliable checkpoint that every executor can read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendkit.session import checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
