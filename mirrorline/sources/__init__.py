"""Readers: JDBC tables and catalogs, Parquet table folders, partitioned folders."""

from mirrorline.sources.files import query_views, read_partitioned, read_table, write_partitioned

__all__ = [
    "read_table",
    "query_views",
    "write_partitioned",
    "read_partitioned",
]
