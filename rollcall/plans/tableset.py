"""An in-memory table set: declared tables given as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame


class TableSet:
    """Attribute access to DataFrames by table name: ``TableSet(students=df, ...)``."""

    def __init__(self, **tables: DataFrame):
        self.__dict__.update(tables)

    def replace(self, **tables: DataFrame) -> "TableSet":
        out = TableSet(**self.__dict__)
        out.__dict__.update(tables)
        return out
