"""Mapping from PostgreSQL column types to the Spark types a JDBC copy produces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PostgreSQL type name (as information_schema.columns.data_type spells it) ->
# Spark SQL type of the replica column.  Spark's PostgreSQL dialect reads
# numeric without a declared scale as decimal(38,18); array element types are
# not known from data_type alone, so ARRAY and anything unlisted maps to null.
POSTGRES_TO_SPARK: dict[str, str] = {
    "smallint": "smallint",
    "integer": "int",
    "bigint": "bigint",
    "real": "float",
    "double precision": "double",
    "numeric": "decimal(38,18)",
    "boolean": "boolean",
    "date": "date",
    "text": "string",
    "character varying": "string",
    "timestamp without time zone": "timestamp",
    "timestamp with time zone": "timestamp",
    "jsonb": "string",
    "uuid": "string",
    "bytea": "binary",
}


def postgres_to_spark_type(data_type: Column | str) -> Column:
    """Spark type name for a PostgreSQL ``data_type``; exact match, else null."""
    c = F.col(data_type) if isinstance(data_type, str) else data_type
    mapping = F.create_map(*[F.lit(x) for kv in POSTGRES_TO_SPARK.items() for x in kv])
    return F.try_element_at(mapping, c)
