"""Replicas stored in segments of neighbouring keys, so that a merge rewrites only the segments it touches.

Each segment is a folder of files, and a version of the replica is a catalog table that lists one folder for each
segment.  A merge writes new folders for the segments that hold incoming keys, then registers a new version that takes all others over as they are.  The
cost follows the change, not the replica, as long as changes come in neighbouring keys, which holds for new and recent rows.

Readers of an older version keep it whole.  The public name changes last, in one step, so a merge that fails changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators import merge
from mirrorline.operators import tables as tb
from mirrorline.operators.ranges import balanced_ranges, range_number

SEGMENT = "_segment"
SEGMENTS = 128
_ADDED_AT_ONCE = 500


def create_segmented(df: DataFrame, namespace: str, name: str, key: str, segments: int = SEGMENTS) -> None:
    """Create ``namespace.name``, or replace it, in about ``segments`` segments of equal row counts by ``key``.

    Rows without a key form a segment of their own.
    """
    staged = tb.stage(df, namespace, name)
    cuts = [r.lower for r in balanced_ranges(staged, key, segments)[1:]]
    _publish(staged, namespace, name, key, cuts, {})


def merge_segmented(source: DataFrame, namespace: str, name: str, key: str) -> list[int | None]:
    """Merge ``source`` by ``key`` like :func:`mirrorline.operators.merge.upsert`; return the segments written again.

    Columns that the source has gained are added, null in all other rows.  The source must be unique by key, and an
    empty one changes nothing.
    """
    spark = source.sparkSession
    source = tb.stage(source, namespace, name)
    merge.assert_unique_keys(source, [key])
    version = tb.current_version_table(spark, namespace, name)
    if version is None or SEGMENT not in spark.table(tb.ident(namespace, version)).columns:
        raise ValueError(f"{namespace}.{name} is not stored in segments")
    folders = segment_folders(spark, namespace, version)
    cuts = _cuts(spark, namespace, version)
    stored = spark.table(tb.ident(namespace, version))
    number = range_number(F.col(tb.quoted(key)), cuts).cast("int")
    touched = [r[0] for r in source.select(number.alias("n")).distinct().collect()]
    if not touched:
        return []
    old = merge.add_missing_columns(stored.where(_within(touched)).drop(SEGMENT), source)
    kept = {n: path for n, path in folders.items() if n not in touched}
    _publish(merge.upsert(old, source, [key], check=False), namespace, name, key, cuts, kept)
    return sorted(touched, key=lambda n: (n is None, n))


def replace_keys(
    spark: SparkSession, namespace: str, name: str, key: str, rows: DataFrame, group: Column, groups: DataFrame
) -> list[int | None]:
    """Put ``rows`` in place of all rows whose ``group`` (an expression over the key) is among ``groups``, a table of one column.

    Returns the segments written again: those that hold such rows now, or get new ones.
    """
    version = tb.current_version_table(spark, namespace, name)
    folders, cuts = segment_folders(spark, namespace, version), _cuts(spark, namespace, version)
    stored = spark.table(tb.ident(namespace, version))
    rows = tb.stage(rows, namespace, name)
    listed = groups.toDF("_group")
    gone = group.eqNullSafe(F.col("_group"))
    number = range_number(F.col(tb.quoted(key)), cuts).cast("int")
    touched = stored.join(listed, gone, "left_semi").select(SEGMENT).union(rows.select(number)).distinct()
    touched = [r[0] for r in touched.collect()]
    left = stored.where(_within(touched)).join(listed, gone, "left_anti").drop(SEGMENT)
    kept = {n: path for n, path in folders.items() if n not in touched}
    _publish(left.unionByName(rows), namespace, name, key, cuts, kept)
    return sorted(touched, key=lambda n: (n is None, n))


def _within(numbers: Sequence[int | None]) -> Column:
    """Whether a stored row lies in one of the numbered segments; only their folders are read."""
    column, known = F.col(SEGMENT), [n for n in numbers if n is not None]
    return column.isin(known) | column.isNull() if None in numbers else column.isin(known)


def read_with_origin(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """The replica's rows, with ``rewritten``: whether the last merge (or the creation) wrote their file."""
    version = tb.current_version_table(spark, namespace, name)
    rows = spark.table(tb.ident(namespace, version))
    return rows.withColumn("rewritten", F.col("_metadata.file_path").contains(f"/_segments/{version}/data/")).drop(SEGMENT)


def segment_folders(spark: SparkSession, namespace: str, version: str) -> dict[int | None, str]:
    """The folder of each segment that a version lists."""
    rows = spark.read.parquet(f"{_root(spark, namespace, version)}/manifest").collect()
    return {r["segment"]: r["folder"] for r in rows}


def _cuts(spark: SparkSession, namespace: str, version: str) -> list:
    rows = spark.read.parquet(f"{_root(spark, namespace, version)}/cuts").orderBy("place").collect()
    return [r["cut"] for r in rows]


def _root(spark: SparkSession, namespace: str, version: str) -> str:
    return f"{tb.namespace_location(spark, namespace)}/_segments/{version}"


def _publish(rows: DataFrame, namespace: str, name: str, key: str, cuts: Sequence, kept: dict[int | None, str]) -> None:
    """Write ``rows`` in segments and publish a version of them and the ``kept`` ones."""
    spark = rows.sparkSession
    version = f"{name}{tb.VERSION_MARK}{uuid.uuid4().hex}"
    root = _root(spark, namespace, version)
    placed = rows.withColumn(SEGMENT, range_number(F.col(tb.quoted(key)), cuts).cast("int"))
    # Rows of a segment come together, and Spark splits those that are too large for one task.
    placed.hint("rebalance", F.col(SEGMENT)).write.partitionBy(SEGMENT).parquet(f"{root}/data")
    written = [r[0] for r in spark.read.schema(placed.schema).parquet(f"{root}/data").select(SEGMENT).distinct().collect()]
    folders = kept | {n: f"{root}/data/{SEGMENT}={'__HIVE_DEFAULT_PARTITION__' if n is None else n}" for n in written}
    spark.createDataFrame(list(folders.items()), "segment int, folder string").coalesce(1).write.parquet(f"{root}/manifest")
    cut_type = rows.schema[key].dataType.simpleString()
    spark.createDataFrame(list(enumerate(cuts)), f"place int, cut {cut_type}").coalesce(1).write.parquet(f"{root}/cuts")

    table = tb.ident(namespace, version)
    columns = ", ".join(f"{tb.quoted(f.name)} {f.dataType.simpleString()}" for f in placed.schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({SEGMENT}) LOCATION '{tb.escaped(root)}/table'")
    listed = [f"PARTITION ({SEGMENT} = {'NULL' if n is None else n}) LOCATION '{tb.escaped(path)}'" for n, path in folders.items()]
    for start in range(0, len(listed), _ADDED_AT_ONCE):
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(listed[start : start + _ADDED_AT_ONCE])}")
    tb.publish_table(spark, namespace, name, version, f"{root}/data", rows.columns)
