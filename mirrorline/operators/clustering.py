"""Files laid out by two columns, so that a filter on either opens only a small share of them.

Rows are cut into stripes of equal size by the first column, and each stripe into cells
of equal size by the second; each cell is one file.  With 8 x 8 cells a value of either
column lies in about one file in eight.  A small index holds the least and greatest value
of each file, so readers leave out files without opening them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE = "file_no"
SAMPLE_ROWS = 100_000
_SHARES = 1_000_000


def write_clustered(df: DataFrame, path: str, first: str, second: str, across: int = 8) -> None:
    """Write all rows of ``df`` to ``path`` in at most ``across`` x ``across`` files, clustered by two columns.

    Cuts come from a sample of about ``SAMPLE_ROWS`` rows, or from all rows where there are fewer; every row is
    written.  Cuts also compare a hash of the row, so that a frequent value is spread over
    several files.  Null sorts before other values.  Choose ``across`` so that one file suits one task.
    """
    if FILE in df.columns:
        raise ValueError(f"the table already has a column {FILE}")
    spark = df.sparkSession
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    a, b = [F.struct(F.col(c).alias("v"), row.alias("h")) for c in (first, second)]
    keys = df.select(a.alias("a"), b.alias("b"))
    count = df.count()
    if not count:
        # A folder of its own keeps the columns readable.
        df.coalesce(1).write.parquet(f"{path}/rows/{FILE}=0")
        _write_index(spark, path, first, second)
        return
    share = min(1.0, SAMPLE_ROWS / count)
    sampled = keys.where(F.pmod(F.xxhash64("a.h", F.lit("sample")), F.lit(_SHARES)) < int(share * _SHARES) + 1)
    in_stripe = Window.partitionBy("stripe").orderBy("b")
    cells = (
        sampled.withColumn("stripe", F.ntile(across).over(Window.orderBy("a")))
        .withColumn("cell", F.ntile(across).over(in_stripe))
        .groupBy("stripe", "cell")
        .agg(F.min("a").alias("a"), F.min("b").alias("b"))
    )
    stripes = cells.groupBy("stripe").agg(F.min("a").alias("a"), F.array_sort(F.collect_list("b")).alias("b"))
    cells_path = f"{path}/_cuts"
    stripes.coalesce(1).write.parquet(cells_path)
    cuts = spark.read.parquet(cells_path).agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("cuts"))

    def place(among: Column, key: Column) -> Column:
        return F.greatest(F.size(F.filter(among, lambda cut: cut <= key)), F.lit(1))

    placed = (
        df.join(F.broadcast(cuts))  # a single row
        .withColumn("_stripe", place(F.transform("cuts", lambda c: c["a"]), a))
        .withColumn(FILE, (F.col("_stripe") - 1) * across + place(F.element_at("cuts", F.col("_stripe"))["b"], b) - 1)
        .drop("cuts", "_stripe")
    )
    placed.repartition(across * across, FILE).write.partitionBy(FILE).parquet(f"{path}/rows")
    _write_index(spark, path, first, second)


def _write_index(spark: SparkSession, path: str, *columns: str) -> None:
    ends = [F.struct(*[f(c).alias(c) for c in columns]).alias(name) for name, f in (("least", F.min), ("most", F.max))]
    read_clustered(spark, path).groupBy(FILE).agg(*ends).coalesce(1).write.parquet(f"{path}/index")


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """All rows, with the number of the file that holds each."""
    return spark.read.parquet(f"{path}/rows")


def read_between(spark: SparkSession, path: str, column: str, low: Column, high: Column) -> DataFrame:
    """Rows whose clustering column ``column`` lies between two values, both included.

    Only files that can hold such rows are opened.
    """
    index = spark.read.parquet(f"{path}/index")
    hit = index.where((F.col("least")[column] <= high) & (F.col("most")[column] >= low))
    numbers = [r[0] for r in hit.select(FILE).collect()]
    return read_clustered(spark, path).where(F.col(FILE).isin(numbers) & F.col(column).between(low, high))
