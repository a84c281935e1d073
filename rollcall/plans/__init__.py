"""Report plans: each report is one lazy DataFrame plan over a table set.

A table set is anything with the declared tables as attributes, such as
``rollcall.sources.tables.Tables`` over stored Parquet or ``TableSet`` over
in-memory DataFrames.
"""
