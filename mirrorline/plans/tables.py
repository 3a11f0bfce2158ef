"""Jobs that exercise target-table operations on the given tables.

Each job creates its own namespace under the shared work folder, performs the
operation and returns what the catalog reads back, so the result reflects what
was stored rather than what was computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mirrorline.operators import tables as tb
from mirrorline.sources.files import read_partitioned, read_table, write_partitioned
from mirrorline.workspace import new_namespace, new_run_dir


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results table, append it again by position, and read the target back."""
    results = read_table(spark, data_dir, "assay_result")
    ns = new_namespace(spark, "append_rows")
    tb.replace_table(results, ns, "assay_result")
    tb.append_rows(results, ns, "assay_result")
    return spark.table(tb.ident(ns, "assay_result"))


APPEND_ROWS_SQL = "SELECT * FROM assay_result UNION ALL SELECT * FROM assay_result"


def delete_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load specimen, delete every row keeping the schema, and count what is left."""
    ns = new_namespace(spark, "delete_all")
    specimen = read_table(spark, data_dir, "specimen")
    tb.replace_table(specimen, ns, "specimen")
    tb.delete_all_rows(spark, ns, "specimen")
    kept = spark.table(tb.ident(ns, "specimen"))
    if kept.schema != specimen.schema:
        raise AssertionError("delete_all_rows changed the table schema")
    return tb.row_count(spark, ns, "specimen")


DELETE_ALL_ROWS_SQL = "SELECT CAST(0 AS BIGINT) AS row_count"


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a copy of site, then replace its schema and rows with specimen's id and status."""
    ns = new_namespace(spark, "replace_table")
    tb.replace_table(read_table(spark, data_dir, "site"), ns, "target")
    tb.replace_table(read_table(spark, data_dir, "specimen").select("id", "status"), ns, "target")
    return spark.table(tb.ident(ns, "target"))


REPLACE_TABLE_SQL = "SELECT id, status FROM specimen"


def reset_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load specimen, reset the namespace, load site, and list the namespace's tables."""
    ns = new_namespace(spark, "reset_namespace")
    tb.replace_table(read_table(spark, data_dir, "specimen"), ns, "specimen")
    tb.reset_namespace(spark, ns)
    tb.replace_table(read_table(spark, data_dir, "site"), ns, "site")
    names = tb.list_tables(spark, ns)
    return spark.createDataFrame([(n,) for n in names], "table_name string")


RESET_NAMESPACE_SQL = "SELECT 'site' AS table_name"


def partitioned_folder_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write specimen ids into one folder per site code and read them back as text."""
    path = f"{new_run_dir(spark, 'partitioned')}/specimen_by_site_code"
    specimen = read_table(spark, data_dir, "specimen").select("id", "site_code")
    write_partitioned(specimen, path, ["site_code"])
    schema = T.StructType([T.StructField("id", T.LongType())])
    back = read_partitioned(spark, path, schema, ["site_code"])
    return back.select("id", "site_code")


PARTITIONED_FOLDER_ROUNDTRIP_SQL = "SELECT id, CASE WHEN site_code = '' THEN NULL ELSE site_code END AS site_code FROM specimen"


def saved_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save site as a named catalog table, then read it by name from a new session.

    The table lives in the session's catalog (a Hive metastore on a cluster), so
    any later session attached to that catalog reads it by name.
    """
    ns = new_namespace(spark, "saved_tables")
    read_table(spark, data_dir, "site").write.format("parquet").saveAsTable(tb.ident(ns, "site"))
    reader = spark.newSession()
    return reader.table(tb.ident(ns, "site"))


SAVED_TABLE_ROUNDTRIP_SQL = "SELECT * FROM site"
