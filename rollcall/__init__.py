"""rollcall: university attendance and curriculum analytics on Spark.

DataFrame-in, DataFrame-out operators (search, graph projection, nested
documents, keyed loads, repeatable sampling) and the reports built from them.
"""

__version__ = "0.1.0"
