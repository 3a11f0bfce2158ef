"""Column profiling: null and distinct counts, key candidates, value containment.

Exact distinct counts over many columns are the expensive part, so jobs first
take mergeable HyperLogLog sketches (``hll_sketch_agg``, one compact binary
buffer per column) in one pass and compute exact counts only for the columns
where the sketch cannot decide.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_LG_K = 14  # 16,384 buckets: relative standard error about 0.8%
SKETCH_RSE = 1.04 / (2 ** (SKETCH_LG_K / 2))
EXACT_BELOW = 1_000


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sketchable(c: Column, dtype: T.DataType) -> Column:
    """The column in a type ``hll_sketch_agg`` accepts, keeping distinct values distinct."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.BooleanType)):
        return c.cast("int")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # -0.0 equals 0.0 by value; every other value has a distinct text form.
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return F.to_json(F.struct(c))


def sketch_distinct(df: DataFrame, name: str) -> Column:
    """Estimated distinct non-null values of one column, as an aggregate expression."""
    c = sketchable(F.col(_q(name)), df.schema[name].dataType)
    if isinstance(df.schema[name].dataType, T.StringType):
        c = F.concat(F.lit("="), c)  # the sketch leaves out empty strings
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K))


def profile_columns(df: DataFrame) -> DataFrame:
    """``(column_name, non_null, nulls, distinct_values)`` for every column, exact."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(_q(c))).alias(f"nn{i}"), F.count_distinct(F.col(_q(c))).alias(f"d{i}")]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nn{i}").alias("non_null"),
            (F.col("_n") - F.col(f"nn{i}")).alias("nulls"),
            F.col(f"d{i}").alias("distinct_values"),
        )
        for i, c in enumerate(df.columns)
    ]
    return row.select(F.inline(F.array(*entries)))


def approx_distinct(df: DataFrame, exact_below: int = EXACT_BELOW) -> DataFrame:
    """``(column_name, approx_distinct)``: HyperLogLog estimate per column.

    Columns whose estimate is below ``exact_below`` get an exact count instead,
    so small cardinalities are reported exactly.
    """
    cols = df.columns
    sketch = df.agg(*[sketch_distinct(df, c).alias(f"a{i}") for i, c in enumerate(cols)])
    estimates = sketch.collect()[0]
    small = [i for i in range(len(cols)) if estimates[f"a{i}"] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(F.col(_q(cols[i]))).alias(f"e{i}") for i in small]).collect()[0]
        exact = {i: row[f"e{i}"] for i in small}
    values = [(c, int(exact.get(i, estimates[f"a{i}"]))) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(values, "column_name string, approx_distinct bigint")


def unique_non_null_columns(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name)`` for columns never null and never repeated.

    Pass 1 counts non-null values and sketches distinct counts; only columns
    whose sketch is within the error bound of the row count are checked exactly.
    """
    cols = df.columns
    first = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.col(_q(c))).alias(f"nn{i}") for i, c in enumerate(cols)],
        *[sketch_distinct(df, c).alias(f"a{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    n = first["_n"]
    candidates = [
        i for i in range(len(cols)) if first[f"nn{i}"] == n and first[f"a{i}"] >= (1 - 8 * SKETCH_RSE) * n
    ]
    keep = []
    if candidates and n > 0:
        exact = df.agg(*[F.count_distinct(F.col(_q(cols[i]))).alias(f"e{i}") for i in candidates]).collect()[0]
        keep = [cols[i] for i in candidates if exact[f"e{i}"] == n]
    rows = [(table_name, c) for c in keep]
    return df.sparkSession.createDataFrame(rows, "table_name string, column_name string")


def containment(columns: Mapping[str, DataFrame]) -> DataFrame:
    """For every ordered pair of distinct columns, how many distinct child values occur in the parent.

    ``columns`` maps a name to a one-column DataFrame ``v``.  All values are
    tagged with their column name and grouped by value once; each value's set
    of columns (at most ``len(columns)`` names) yields the pairs it supports.
    """
    names = list(columns)
    tagged = None
    for name, frame in columns.items():
        part = frame.where(F.col("v").isNotNull()).select(F.lit(name).alias("col"), "v")
        tagged = part if tagged is None else tagged.unionByName(part)
    per_value = tagged.groupBy("v").agg(F.collect_set("col").alias("cols"))
    child_values = per_value.select(F.explode("cols").alias("child")).groupBy("child").agg(
        F.count(F.lit(1)).alias("child_values")
    )
    pairs = per_value.select(F.explode("cols").alias("child"), "cols").select(
        "child", F.explode("cols").alias("parent")
    ).where(F.col("child") != F.col("parent"))
    contained = pairs.groupBy("child", "parent").agg(F.count(F.lit(1)).alias("contained"))
    spark = tagged.sparkSession
    all_pairs = spark.createDataFrame([(c, p) for c in names for p in names if c != p], "child string, parent string")
    out = all_pairs.join(child_values, "child", "left").join(contained, ["child", "parent"], "left")
    return out.select(
        "child",
        "parent",
        F.coalesce("child_values", F.lit(0)).cast("bigint").alias("child_values"),
        F.coalesce("contained", F.lit(0)).cast("bigint").alias("contained"),
        (F.coalesce("contained", F.lit(0)) / F.col("child_values")).cast("double").alias("ratio"),
    )
