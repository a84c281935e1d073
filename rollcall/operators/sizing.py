"""Cutting a plan's lineage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from rollcall.sources.storage import sized_shuffles


def checkpointed(df: DataFrame) -> DataFrame:
    """df written to the checkpoint folder and read back from there, computed once.

    Writing a checkpoint runs the plan twice unless it is cached, so it is
    cached for the duration of the write only and released right after.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with sized_shuffles(df):
            return cached.checkpoint()
    finally:
        cached.unpersist()
