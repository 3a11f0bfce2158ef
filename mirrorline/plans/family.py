"""Aliquot families: specimens linked to their parent specimen by ``parent_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.graph import resolve_roots
from mirrorline.sources.files import read_table


def specimen_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root ancestor and depth of every specimen (null on parent-link cycles)."""
    s = read_table(spark, data_dir, "specimen").select("id", "parent_id")
    return resolve_roots(s, "id", "parent_id")


SPECIMEN_FAMILY_ROOTS_SQL = """
WITH RECURSIVE walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM specimen
  UNION ALL
  SELECT w.id, s.parent_id, w.depth + 1
  FROM walk w JOIN specimen s ON s.id = w.cur
  JOIN specimen p ON p.id = s.parent_id
  WHERE w.depth < (SELECT count(*) FROM specimen)
),
ends AS (
  SELECT w.id, w.cur, w.depth FROM walk w JOIN specimen s ON s.id = w.cur
  WHERE s.parent_id IS NULL OR s.parent_id NOT IN (SELECT id FROM specimen)
)
SELECT s.id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth
FROM specimen s LEFT JOIN ends e ON e.id = s.id
"""


def specimen_family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and deepest chain under every root specimen."""
    roots = specimen_family_roots(spark, data_dir).where(F.col("root_id").isNotNull())
    return roots.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("members"), F.max("depth").cast("int").alias("max_depth")
    )


SPECIMEN_FAMILY_SIZES_SQL = f"""
WITH r AS ({SPECIMEN_FAMILY_ROOTS_SQL})
SELECT root_id, count(*) AS members, max(depth) AS max_depth FROM r WHERE root_id IS NOT NULL GROUP BY root_id
"""
