"""Ready-to-run jobs over an archive's tables.

Each job takes ``(spark, root)``, where ``root`` is a folder of Parquet
tables (``listing_lines``, ``ledger``, ``inventory``, ...), applies the
operators with their default parameters and returns a DataFrame.  Jobs that
publish files write them under a fresh folder of the session's shared
checkpoint root.  Some jobs carry a DuckDB SQL statement of the same result
(``*_SQL`` constants) that the tests run over the same tables.
"""
