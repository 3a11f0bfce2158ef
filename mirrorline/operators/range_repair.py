"""Find the key ranges in which a replica differs from its source, and repair only those.

Both sides are reduced to a count and two digests for each range of keys, and these small tables are compared.  Rows of
the source are then fetched only for ranges that differ, and only the segments of the replica that hold such ranges are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorline.operators import segments
from mirrorline.operators import tables as tb

RANGE_WIDTH = 1000


def row_digests(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of whole rows, as decimals that can be summed.

    The hash functions skip nulls, so whether a value is null is hashed before it; arrays and structs are hashed as JSON, which names their nulls.
    """
    inputs: list[Column] = []
    for field in df.schema.fields:
        column = F.col(tb.quoted(field.name))
        nested = isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType))
        inputs += [column.isNull(), F.to_json(F.struct(column), {"ignoreNullFields": "false"}) if nested else column]
    return tuple(F.xxhash64(F.lit(seed), *inputs).cast("decimal(38,0)") for seed in (17, 1_000_003))


def key_range_of(key: str, width: int) -> Column:
    """Number of the range of ``width`` keys that holds an integer key, rounded toward minus infinity."""
    column = F.col(tb.quoted(key)).cast("long")
    return (column - F.pmod(column, F.lit(width).cast("long"))) / F.lit(width)


def differing_ranges(source: DataFrame, replica: DataFrame, key: str, width: int = RANGE_WIDTH) -> DataFrame:
    """(range_no, source_rows, replica_rows) for each range of keys in which the two differ as bags of whole rows.

    Rows without a key form the range null.  Columns are compared by name, and both sides must have the same ones.
    """
    if dict(source.dtypes) != dict(replica.dtypes):
        raise ValueError("source and replica have different columns")

    def summary(df: DataFrame, side: str) -> DataFrame:
        first, second = row_digests(df.select(*[tb.quoted(c) for c in source.columns]))
        rows = df.select(key_range_of(key, width).cast("long").alias("range_no"), first.alias("d1"), second.alias("d2"))
        return rows.groupBy("range_no").agg(F.count(F.lit(1)).alias("n"), F.sum("d1").alias("d1"), F.sum("d2").alias("d2")).withColumn("side", F.lit(side))

    both = summary(source, "source").unionByName(summary(replica, "replica"))
    at = lambda side, column: F.sum(F.when(F.col("side") == side, F.col(column)).otherwise(0))
    found = both.groupBy("range_no").agg(
        at("source", "n").alias("source_rows"), at("replica", "n").alias("replica_rows"),
        *[(at("source", d) != at("replica", d)).alias(f"other_{d}") for d in ("d1", "d2")],
    )
    return found.where("source_rows != replica_rows OR other_d1 OR other_d2").select("range_no", "source_rows", "replica_rows")


def repair_ranges(source: DataFrame, namespace: str, name: str, key: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Make a segmented replica equal to ``source``; return the ranges that differed, as they were before.

    Ranges that agree are neither fetched nor, unless they share a segment with one that differs, written.  The previous
    version stays readable, also if the repair fails.
    """
    spark = source.sparkSession
    replica = spark.table(tb.ident(namespace, name))
    damage = tb.stage(differing_ranges(source, replica, key, width), namespace, f"{name}_damage")
    spans = damage.agg(F.min("range_no"), F.max("range_no"), F.count(F.lit(1)), F.count("range_no")).first()
    if spans[2] == 0:
        return damage
    # The least and greatest key reach the source as a filter; ranges between them that agree are left out by the join.
    column = F.col(tb.quoted(key)).cast("long")
    near = column.between(F.lit(spans[0]) * width, F.lit(spans[1]) * width + (width - 1)) if spans[3] else F.lit(False)
    if spans[3] < spans[2]:
        near = near | column.isNull()
    wanted = damage.select(F.col("range_no").alias("_range"))
    number = key_range_of(key, width).cast("long")
    fresh = source.where(near).join(wanted, number.eqNullSafe(F.col("_range")), "left_semi")
    segments.replace_keys(spark, namespace, name, key, fresh, number, wanted)
    return damage
