"""Jobs that prepare specimen data for the people who analyse it.

Specimens are released without identifiers, their JSON attributes get typed columns, and
a replica is laid out for the two filters that analysts use most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions.text import strip_space
from mirrorline.functions.time import utc_date, utc_month
from mirrorline.operators import lookup, shred
from mirrorline.operators import tables as tb
from mirrorline.operators.clustering import read_clustered, write_clustered
from mirrorline.operators.release import coarsen_until_shared
from mirrorline.sources.files import read_table
from mirrorline.workspace import new_namespace, new_run_dir

LEAST_PATIENTS = 5


def release_for_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens without identifiers, described so that at least five patients share each description.

    A specimen is described by assay, site and month; where too few patients share that, by
    assay, region and year; where too few share that either, it is withheld.
    """
    specimen = read_table(spark, data_dir, "specimen").select(
        "patient_ref",
        F.upper(strip_space("assay_code")).alias("assay"),
        "site_id",
        utc_month("collected_at").alias("month"),
        F.trunc(utc_date("collected_at"), "year").alias("year"),
        "volume_ml",
        "confirmed_positive",
    )
    placed = lookup.lookup_enrich(specimen, read_table(spark, data_dir, "site"), "site_id", ["region"], on_missing="null")
    levels = [["assay", "site_id", "month"], ["assay", "region", "year"]]
    shared = coarsen_until_shared(placed, "patient_ref", levels, LEAST_PATIENTS)
    fine = F.col("level") == 0
    released = shared.select(
        F.when(fine, "month").otherwise("year").alias("detail"),
        "assay",
        F.when(fine, F.col("site_id")).alias("site_id"),
        "region",
        F.when(fine, F.col("month")).otherwise(F.col("year")).alias("period_start"),
        "volume_ml",
        "confirmed_positive",
    )
    ns = new_namespace(spark, "research_release")
    tb.replace_table(released, ns, "specimen")
    return spark.table(tb.ident(ns, "specimen"))


RELEASE_FOR_RESEARCH_SQL = r"""
WITH s AS (
  SELECT patient_ref, upper(trim(assay_code, E' \t\n\x0b\f\r')) AS assay, s.site_id, t.region,
    CAST(date_trunc('month', collected_at) AS DATE) AS month,
    CAST(date_trunc('year', collected_at) AS DATE) AS year, volume_ml, confirmed_positive
  FROM specimen s LEFT JOIN site t ON s.site_id = t.site_id),
f AS (SELECT *, count(DISTINCT patient_ref) OVER (PARTITION BY assay, site_id, month) >= 5 AS fine FROM s),
r AS (SELECT * FROM f WHERE NOT fine),
g AS (SELECT assay, region, year FROM r GROUP BY ALL HAVING count(DISTINCT patient_ref) >= 5)
SELECT 'month' AS detail, assay, site_id, region, month AS period_start, volume_ml, confirmed_positive
FROM f WHERE fine
UNION ALL
SELECT 'year', r.assay, NULL, r.region, r.year, volume_ml, confirmed_positive
FROM r JOIN g ON r.assay IS NOT DISTINCT FROM g.assay AND r.region IS NOT DISTINCT FROM g.region
  AND r.year IS NOT DISTINCT FROM g.year
"""


def shred_specimen_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields found in specimen attributes, and which of them got a typed column in the written table."""
    ns = new_namespace(spark, "specimen_attrs")
    specimen = read_table(spark, data_dir, "specimen").select("id", "attrs")
    fields = shred.choose_columns(tb.stage(shred.count_fields(specimen, "attrs"), ns, "field_counts"))
    tb.replace_table(shred.shred(specimen, "attrs", fields), ns, "specimen_attrs")
    return fields.select("path", "type", F.col("rows").alias("specimens"), "own_column")


def cluster_for_two_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file that holds each specimen in a replica laid out by collection time and patient."""
    path = new_run_dir(spark, "specimen_by_time_and_patient")
    write_clustered(read_table(spark, data_dir, "specimen"), path, "collected_at", "patient_ref")
    return read_clustered(spark, path).select("id", "file_no")
