"""Operators over a source's catalog: table discovery, key columns, schema drift.

They take the catalog as DataFrames shaped like PostgreSQL's
``information_schema.tables`` and ``information_schema.columns`` (optionally
with ``table_oid`` and ``captured_at`` when captures are kept over time), so
they work the same on a live JDBC catalog and on stored captures.  Names and
types are compared exactly: ``public`` is not ``Public`` and ``id`` is not ``ID``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorline.functions.names import qualify_name, strip_qualifier
from mirrorline.functions.types import postgres_to_spark_type

BASE_TABLE = "BASE TABLE"


def base_tables(tables: DataFrame, schema: str = "public") -> DataFrame:
    """Catalog rows of base tables in ``schema`` (views and other schemas left out)."""
    return tables.where((F.col("table_schema") == schema) & (F.col("table_type") == BASE_TABLE))


def discover_tables(tables: DataFrame, schema: str = "public") -> DataFrame:
    """``(table_catalog, full_name)`` of every base table in ``schema``, ``full_name`` = ``schema.table``."""
    return base_tables(tables, schema).select(
        "table_catalog", qualify_name("table_schema", "table_name").alias("full_name")
    )


def work_list(tables: DataFrame, schema: str = "public") -> DataFrame:
    """One string per base table of ``schema``: the bare names a replication run iterates over."""
    full = discover_tables(tables, schema)
    return full.select(strip_qualifier("full_name").cast("string").alias("name"))


def latest_capture(columns: DataFrame, key: str = "table_oid", ts: str = "captured_at") -> DataFrame:
    """Rows of each relation's latest capture (greatest ``ts`` per ``key``)."""
    w = Window.partitionBy(key)
    return columns.withColumn("_latest", F.max(ts).over(w)).where(F.col(ts) == F.col("_latest")).drop("_latest")


def relations_with_column(columns: DataFrame, column: str = "id", schema: str = "public") -> DataFrame:
    """Relations in ``schema`` whose latest capture has a column named exactly ``column``."""
    latest = latest_capture(columns)
    hit = latest.where((F.col("table_schema") == schema) & (F.col("column_name") == column))
    return hit.select("table_oid", "table_catalog", "table_schema", "table_name").distinct()


def mergeable_tables(tables: DataFrame, columns: DataFrame, column: str = "id", schema: str = "public") -> DataFrame:
    """Base tables of ``schema`` whose latest capture has the merge-key column."""
    keyed = relations_with_column(columns, column, schema).select("table_oid")
    return base_tables(tables, schema).join(keyed, "table_oid", "left_semi")


def summarize(tables: DataFrame) -> DataFrame:
    """Relation counts per ``(table_catalog, table_schema, table_type)``."""
    return tables.groupBy("table_catalog", "table_schema", "table_type").agg(F.count(F.lit(1)).alias("relations"))


def schema_drift(columns: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between each relation's earliest and latest capture."""
    w = Window.partitionBy("table_oid")
    marked = (
        columns.select("table_oid", "column_name", "data_type", "captured_at")
        .withColumn("_first", F.min("captured_at").over(w))
        .withColumn("_last", F.max("captured_at").over(w))
        .where(F.col("_first") < F.col("_last"))
    )
    old = marked.where(F.col("captured_at") == F.col("_first")).select(
        "table_oid", "column_name", F.col("data_type").alias("old_type")
    )
    new = marked.where(F.col("captured_at") == F.col("_last")).select(
        "table_oid", "column_name", F.col("data_type").alias("new_type")
    )
    both = old.join(new, ["table_oid", "column_name"], "full")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("dropped"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "table_oid", "column_name", "change", "old_type", "new_type"
    )


def name_collisions(tables: DataFrame, schema: str = "public") -> DataFrame:
    """Groups of distinct base-table names per database that are equal once lower-cased."""
    names = base_tables(tables, schema).select("table_catalog", "table_name").distinct()
    grouped = names.groupBy("table_catalog", F.lower("table_name").alias("lower_name")).agg(
        F.array_sort(F.collect_list("table_name")).alias("names")
    )
    return grouped.where(F.size("names") >= 2)


def type_mapping(columns: DataFrame) -> DataFrame:
    """Spark type of each column in the latest capture, from its PostgreSQL type."""
    return latest_capture(columns).select(
        "table_oid", "column_name", "data_type", postgres_to_spark_type("data_type").alias("spark_type")
    )


def replica_faults(replica_columns: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Columns in which a replica departs from what its source's latest capture implies.

    A column only the source has is ``missing``, one only the replica has is
    ``extra``, and one whose type is not the implied one is ``retyped``; source types
    without a known Spark type are not judged.  Relations without a replica are left out.
    """
    key = ["table_oid", "column_name"]
    replica = replica_columns.select(*key, F.col("data_type").alias("replica_type")).dropDuplicates(key)
    source = type_mapping(source_columns).dropDuplicates(key).join(
        replica.select("table_oid").distinct(), "table_oid", "left_semi"
    )
    both = source.select(*key, F.lit(True).alias("_in_source"), F.col("spark_type").alias("implied_type")).join(
        replica.withColumn("_in_replica", F.lit(True)), key, "full"
    )
    fault = (
        F.when(F.col("_in_replica").isNull(), F.lit("missing"))
        .when(F.col("_in_source").isNull(), F.lit("extra"))
        .when(F.col("implied_type") != F.col("replica_type"), F.lit("retyped"))
    )
    return both.withColumn("fault", fault).where(F.col("fault").isNotNull()).select(
        *key, "fault", "implied_type", "replica_type"
    )


# Types that widen into each other, narrowest first.
WIDENING = (
    ("smallint", "integer", "bigint", "numeric"),
    ("real", "double precision"),
    ("date", "timestamp without time zone", "timestamp with time zone"),
)


def common_schema(tables: DataFrame, columns: DataFrame, schema: str = "public") -> DataFrame:
    """Columns of one shared replica for the base tables of equal name in many databases.

    A column that any of the relations has in its latest capture is kept.  ``common_type`` is
    the type they agree on, else the widest if all of them widen into it, else ``text``.  A column
    that some relation lacks, or that may be null in one, is nullable.
    """
    named = base_tables(tables, schema).select("table_oid", "table_name").distinct()
    all_of_name = named.groupBy("table_name").agg(F.count(F.lit(1)).alias("_all"))
    held = latest_capture(columns).select("table_oid", "column_name", "data_type", "is_nullable").join(named, "table_oid")
    places = [F.array_position(F.array(*map(F.lit, chain)), F.col("data_type")) for chain in WIDENING]
    grouped = held.groupBy("table_name", "column_name").agg(
        F.count_distinct("table_oid").alias("relations"),
        F.min("data_type").alias("_low"),
        F.max("data_type").alias("_high"),
        F.bool_or(~F.col("is_nullable").eqNullSafe("NO")).alias("_null"),
        *[f(p).alias(f"{name}{i}") for i, p in enumerate(places) for name, f in (("_least", F.min), ("_most", F.max))],
    )
    common = F.when(F.col("_low") == F.col("_high"), F.col("_low"))
    for i, chain in enumerate(WIDENING):
        widest = F.element_at(F.array(*map(F.lit, chain)), F.greatest(F.col(f"_most{i}"), F.lit(1)).cast("int"))
        common = common.when(F.col(f"_least{i}") > 0, widest)
    lacking = F.col("_all") - F.col("relations")
    return grouped.join(all_of_name, "table_name").select(
        "table_name", "column_name", "relations", lacking.alias("lacking"),
        common.otherwise(F.lit("text")).alias("common_type"), ((lacking > 0) | F.col("_null")).alias("nullable"),
    )
