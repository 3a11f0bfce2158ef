"""Jobs over stored catalog captures (``source_tables``, ``source_columns``).

Each job takes the folder holding the table datasets and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables of the
same names; the test suite compares each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions.names import like_all, qualify_name, strip_qualifier
from mirrorline.operators import catalog as cat
from mirrorline.sources.files import read_table


def read_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table catalog as ordinary rows, text copied exactly."""
    t = read_table(spark, data_dir, "source_tables")
    return t.select("table_oid", "table_catalog", "table_schema", "table_name", "table_type")


READ_TABLE_CATALOG_SQL = """
SELECT table_oid, table_catalog, table_schema, table_name, table_type FROM source_tables
"""


def read_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each relation's latest column capture."""
    c = read_table(spark, data_dir, "source_columns")
    return cat.latest_capture(c).select(
        "table_oid", "table_schema", "table_name", "column_name", "ordinal_position", "data_type"
    )


READ_COLUMN_CATALOG_SQL = """
SELECT table_oid, table_schema, table_name, column_name, ordinal_position, data_type
FROM source_columns c
WHERE captured_at = (SELECT max(captured_at) FROM source_columns m WHERE m.table_oid = c.table_oid)
"""


def discover_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base tables of schema ``public`` per database, as ``public.<name>``."""
    return cat.discover_tables(read_table(spark, data_dir, "source_tables"), "public")


DISCOVER_BASE_TABLES_SQL = """
SELECT table_catalog, table_schema || '.' || table_name AS full_name
FROM source_tables WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
"""


def extract_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replication work list: one bare name per public base table, repeats kept."""
    return cat.work_list(read_table(spark, data_dir, "source_tables"), "public")


EXTRACT_NAME_LIST_SQL = """
SELECT CAST(table_name AS VARCHAR) AS name
FROM source_tables WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
"""


def tables_with_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations of schema ``public`` (any type) whose latest capture has a column ``id``."""
    return cat.relations_with_column(read_table(spark, data_dir, "source_columns"), "id", "public")


TABLES_WITH_KEY_COLUMN_SQL = """
SELECT DISTINCT table_oid, table_catalog, table_schema, table_name
FROM source_columns c
WHERE captured_at = (SELECT max(captured_at) FROM source_columns m WHERE m.table_oid = c.table_oid)
  AND table_schema = 'public' AND column_name = 'id'
"""


def mergeable_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public base tables with an ``id`` column: merged, not replaced, by incremental runs."""
    tables = read_table(spark, data_dir, "source_tables")
    columns = read_table(spark, data_dir, "source_columns")
    return cat.mergeable_tables(tables, columns, "id", "public").select("table_oid", "table_catalog", "table_name")


MERGEABLE_TABLES_SQL = """
SELECT t.table_oid, t.table_catalog, t.table_name
FROM source_tables t
WHERE t.table_schema = 'public' AND t.table_type = 'BASE TABLE'
  AND EXISTS (
    SELECT 1 FROM source_columns c
    WHERE c.table_oid = t.table_oid AND c.column_name = 'id'
      AND c.captured_at = (SELECT max(captured_at) FROM source_columns m WHERE m.table_oid = c.table_oid))
"""


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation counts by database, schema and type."""
    return cat.summarize(read_table(spark, data_dir, "source_tables"))


CATALOG_SUMMARY_SQL = """
SELECT table_catalog, table_schema, table_type, count(*) AS relations
FROM source_tables GROUP BY ALL
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added, dropped or retyped between first and last capture of each relation."""
    return cat.schema_drift(read_table(spark, data_dir, "source_columns"))


SCHEMA_DRIFT_REPORT_SQL = """
WITH b AS (
  SELECT table_oid, min(captured_at) AS first_at, max(captured_at) AS last_at
  FROM source_columns GROUP BY table_oid HAVING min(captured_at) < max(captured_at)),
old AS (SELECT c.table_oid, column_name, data_type FROM source_columns c JOIN b
        ON c.table_oid = b.table_oid AND c.captured_at = b.first_at),
new AS (SELECT c.table_oid, column_name, data_type FROM source_columns c JOIN b
        ON c.table_oid = b.table_oid AND c.captured_at = b.last_at)
SELECT coalesce(o.table_oid, n.table_oid) AS table_oid,
       coalesce(o.column_name, n.column_name) AS column_name,
       CASE WHEN o.column_name IS NULL THEN 'added'
            WHEN n.column_name IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       o.data_type AS old_type, n.data_type AS new_type
FROM old o FULL JOIN new n ON o.table_oid = n.table_oid AND o.column_name = n.column_name
WHERE o.column_name IS NULL OR n.column_name IS NULL OR o.data_type <> n.data_type
"""


def target_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public base-table names per database that collide once lower-cased."""
    return cat.name_collisions(read_table(spark, data_dir, "source_tables"), "public")


TARGET_NAME_COLLISIONS_SQL = """
SELECT table_catalog, lower(table_name) AS lower_name, list_sort(list(DISTINCT table_name)) AS names
FROM source_tables WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
GROUP BY table_catalog, lower(table_name)
HAVING count(DISTINCT table_name) >= 2
"""


def source_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark type each replicated column will have, from its PostgreSQL type."""
    return cat.type_mapping(read_table(spark, data_dir, "source_columns"))


SOURCE_TYPE_MAPPING_SQL = """
SELECT table_oid, column_name, data_type,
  CASE data_type
    WHEN 'smallint' THEN 'smallint'
    WHEN 'integer' THEN 'int'
    WHEN 'bigint' THEN 'bigint'
    WHEN 'real' THEN 'float'
    WHEN 'double precision' THEN 'double'
    WHEN 'numeric' THEN 'decimal(38,18)'
    WHEN 'boolean' THEN 'boolean'
    WHEN 'date' THEN 'date'
    WHEN 'text' THEN 'string'
    WHEN 'character varying' THEN 'string'
    WHEN 'timestamp without time zone' THEN 'timestamp'
    WHEN 'timestamp with time zone' THEN 'timestamp'
    WHEN 'jsonb' THEN 'string'
    WHEN 'uuid' THEN 'string'
    WHEN 'bytea' THEN 'binary'
  END AS spark_type
FROM source_columns c
WHERE captured_at = (SELECT max(captured_at) FROM source_columns m WHERE m.table_oid = c.table_oid)
"""


def replica_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica columns that are missing, extra or of another type than the source's catalog implies."""
    return cat.replica_faults(read_table(spark, data_dir, "replica_columns"), read_table(spark, data_dir, "source_columns"))


REPLICA_SCHEMA_CHECK_SQL = f"""
WITH s AS (SELECT DISTINCT table_oid, column_name, spark_type FROM ({SOURCE_TYPE_MAPPING_SQL})
           WHERE table_oid IN (SELECT table_oid FROM replica_columns)),
r AS (SELECT DISTINCT table_oid, column_name, data_type FROM replica_columns)
SELECT coalesce(s.table_oid, r.table_oid) AS table_oid, coalesce(s.column_name, r.column_name) AS column_name,
       CASE WHEN r.table_oid IS NULL THEN 'missing' WHEN s.table_oid IS NULL THEN 'extra' ELSE 'retyped' END AS fault,
       s.spark_type AS implied_type, r.data_type AS replica_type
FROM s FULL JOIN r ON s.table_oid = r.table_oid AND s.column_name = r.column_name
WHERE r.table_oid IS NULL OR s.table_oid IS NULL OR s.spark_type <> r.data_type
"""


def derive_labelled_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """``table_type:table_name`` labels: an expression of columns and literals under an alias."""
    t = read_table(spark, data_dir, "source_tables")
    return t.select("table_oid", F.concat("table_type", F.lit(":"), "table_name").alias("label"))


DERIVE_LABELLED_COLUMN_SQL = """
SELECT table_oid, table_type || ':' || table_name AS label FROM source_tables
"""


def filter_like_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows passing two case-sensitive LIKE tests joined by AND."""
    t = read_table(spark, data_dir, "source_tables")
    return t.where(like_all({"table_name": "spec%", "table_type": "%TABLE"})).select("table_oid", "table_name")


FILTER_LIKE_PATTERNS_SQL = """
SELECT table_oid, table_name FROM source_tables
WHERE table_name LIKE 'spec%' AND table_type LIKE '%TABLE'
"""


def strip_schema_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare name after the first dot of ``schema.table``."""
    t = read_table(spark, data_dir, "source_tables")
    full = qualify_name("table_schema", "table_name")
    return t.select("table_oid", strip_qualifier(full).alias("bare_name"))


STRIP_SCHEMA_QUALIFIER_SQL = """
SELECT table_oid,
       substr(table_schema || '.' || table_name, strpos(table_schema || '.' || table_name, '.') + 1) AS bare_name
FROM source_tables
"""


def common_schema_across_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table name and column, how one replica could hold the tables of that name from all databases."""
    tables = read_table(spark, data_dir, "source_tables")
    return cat.common_schema(tables, read_table(spark, data_dir, "source_columns"))


COMMON_SCHEMA_ACROSS_DATABASES_SQL = """
WITH t AS (SELECT DISTINCT table_oid, table_name FROM source_tables
           WHERE table_schema = 'public' AND table_type = 'BASE TABLE'),
n AS (SELECT table_name, count(*) AS relations FROM t GROUP BY table_name),
c AS (SELECT t.table_name, c.* EXCLUDE (table_name) FROM source_columns c JOIN t ON c.table_oid = t.table_oid
      WHERE captured_at = (SELECT max(captured_at) FROM source_columns m WHERE m.table_oid = c.table_oid)),
g AS (SELECT table_name, column_name, count(DISTINCT table_oid) AS relations,
        list_distinct(list(data_type)) AS types, bool_or(is_nullable IS DISTINCT FROM 'NO') AS n
      FROM c GROUP BY ALL)
SELECT g.table_name, g.column_name, g.relations, n.relations - g.relations AS lacking,
  CASE WHEN len(types) = 1 THEN types[1]
    WHEN len(list_filter(types, lambda x: x NOT IN ('smallint', 'integer', 'bigint', 'numeric'))) = 0 THEN
      CASE WHEN list_contains(types, 'numeric') THEN 'numeric' WHEN list_contains(types, 'bigint') THEN 'bigint'
        ELSE 'integer' END
    WHEN len(list_filter(types, lambda x: x NOT IN ('real', 'double precision'))) = 0 THEN 'double precision'
    WHEN len(list_filter(types, lambda x: x NOT IN
      ('date', 'timestamp without time zone', 'timestamp with time zone'))) = 0 THEN
      CASE WHEN list_contains(types, 'timestamp with time zone') THEN 'timestamp with time zone'
        ELSE 'timestamp without time zone' END
    ELSE 'text' END AS common_type,
  n.relations > g.relations OR g.n AS nullable
FROM g JOIN n ON g.table_name = n.table_name
"""
