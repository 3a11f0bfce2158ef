"""Link embedding vectors by cosine, with candidates from p-stable hashing.

On unit vectors a cosine bound is a bound on the Euclidean distance.  Each table hashes a vector by the cells
its projections onto random Gaussian directions fall into; near vectors fall into the same cells in one
of the tables with a known probability, from which the number of tables follows.  All that share a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.components import connected_components
from mirrorline.llm.storage import map_batches, materialize, quoted, send_library
from mirrorline.llm.text import mix
from mirrorline.sources.files import read_table

CELL_WIDTH = 2.0
PROJECTIONS = 12
RECALL = 0.9
_BLOCK_ROWS = 512


def same_cell_chance(distance: float, width: float = CELL_WIDTH) -> float:
    """How likely two vectors at this distance fall into the same cell of one projection."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def tables_for(threshold: float, recall: float = RECALL, projections: int = PROJECTIONS) -> int:
    """Tables that find a pair right at the cosine ``threshold`` with probability ``recall``; nearer pairs do better."""
    chance = same_cell_chance(math.sqrt(max(2 - 2 * threshold, 1e-9))) ** projections
    return math.ceil(math.log(1 - recall) / math.log(1 - chance))


def unit_vectors(column: pa.Array) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Vectors that have a direction, scaled to length 1, and their row numbers, both by dimension."""
    by_size: dict[int, list[int]] = {}
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64) if len(column) else np.zeros(0)
    offsets = column.offsets.to_numpy()
    for i, usable in enumerate(column.is_valid().to_pylist()):
        if usable and offsets[i + 1] > offsets[i]:
            by_size.setdefault(int(offsets[i + 1] - offsets[i]), []).append(i)
    units, rows = {}, {}
    for size, numbers in by_size.items():
        found = values[offsets[numbers][:, None] + np.arange(size)]
        with np.errstate(all="ignore"):
            found = found / np.abs(found).max(1, keepdims=True)
            found = found / np.sqrt((found * found).sum(1, keepdims=True))
        usable = np.isfinite(found).all(1)
        units[size], rows[size] = found[usable], np.array(numbers)[usable]
    return units, rows


def bucket_ids(units: np.ndarray, tables: int, projections: int = PROJECTIONS, width: float = CELL_WIDTH) -> np.ndarray:
    """The bucket of each vector in each table; the directions depend on the dimension alone."""
    size = units.shape[1]
    random = np.random.Generator(np.random.PCG64(size))
    directions = random.standard_normal((size, tables * projections))
    shifts = random.uniform(0, width, tables * projections)
    cells = np.floor((units @ directions + shifts) / width).astype(np.int64).view(np.uint64).reshape(-1, tables, projections)
    ids = np.full(cells.shape[:2], size, np.uint64)
    for k in range(projections):
        ids = mix(ids + cells[:, :, k] + np.uint64(0x9E3779B97F4A7C15))
    return ids.view(np.int64)


def _bucketed(vectors: DataFrame, tables: int) -> DataFrame:
    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rows = unit_vectors(batch.column("vector"))
            for size, found in units.items():
                buckets = pa.array(list(bucket_ids(found, tables)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows[size])), pa.array([v.tobytes() for v in found], pa.binary()), buckets], ["id", "unit", "buckets"]
                )

    return map_batches(vectors, hash_vectors, "id long, unit binary, buckets array<long>")


def _compare_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """For each group of at most two blocks: links of each vector that no earlier table finds, and the smallest id they reach."""
    send_library(members.sparkSession)
    names = ["id", "links", "least"]

    def compare(group: pa.Table) -> pa.Table:
        table, low, high = (group.column(c)[0].as_py() for c in ("place", "low", "high"))
        ids, weights, blocks = (group.column(c).to_numpy() for c in ("id", "weight", "block"))
        units = np.frombuffer(b"".join(group.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
        near = units @ units.T >= threshold
        near &= (blocks[:, None] != blocks[None, :]) if low != high else ~np.eye(len(ids), dtype=bool)
        x, y = np.nonzero(near)
        buckets = np.array(group.column("earlier").to_pylist(), np.int64).reshape(len(ids), -1)
        for k in range(table):
            new = buckets[x, k] != buckets[y, k]
            x, y = x[new], y[new]
        if x.size == 0:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        links, least = np.zeros(len(ids), np.int64), ids.copy()
        np.add.at(links, x, weights[y])
        while True:
            reached = least.copy()
            np.minimum.at(reached, x, least[y])
            if (reached == least).all():
                break
            least = reached
        linked = np.flatnonzero(links)
        return pa.table([pa.array(ids[linked]), pa.array(links[linked]), pa.array(least[linked])], names)

    return members.groupBy("place", "bucket", "low", "high").applyInArrow(compare, "id long, links long, least long")


def link_vectors(vectors: DataFrame, threshold: float, key: str, vector: str, recall: float = RECALL) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for each row.

    Vectors link when their cosine in double precision is at least ``threshold``.  Equal
    vectors are compared once.  Vectors that are null, empty or zero, or hold a null, an infinity or
    NaN, link with nothing; so do vectors of different dimensions.  Large buckets are cut into blocks that are compared
    two at a time, so no task gets a whole bucket and no pairs are written.  Keys are integers and tell vectors apart:
    rows that repeat a key get the same answer, in which each of them counts as a link.  Rows without a key link with nothing.
    """
    rows = vectors.select(F.col(quoted(key)).cast("long").alias("id"), F.col(quoted(vector)).alias("vector"))
    found = materialize(_bucketed(rows.where("id is not null"), tables_for(threshold, recall)), "vector-buckets")
    digest = F.md5("unit").alias("digest")
    classes = found.groupBy(digest).agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    classes = materialize(classes, "vector-classes")
    distinct = materialize(found.join(classes.select("id", "weight"), "id"), "distinct-vectors")

    places = distinct.select("id", F.posexplode("buckets").alias("place", "bucket"))
    sizes = places.groupBy("place", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / _BLOCK_ROWS).cast("int")
    members = places.join(sizes, ["place", "bucket"]).select("id", "place", "bucket", blocks.alias("blocks"))
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.join(distinct.select("id", "weight", "unit", "buckets"), "id").select(
        "id", "weight", "unit", "place", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.slice("buckets", F.lit(1), F.col("place")).alias("earlier"),
    )
    compared = materialize(_compare_buckets(members, threshold), "vector-links")

    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    classes = classes.join(links, "id", "left").join(components, "id", "left")
    classes = classes.select("digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    linked = found.select("id", digest).join(classes, "digest").drop("digest")
    linked = linked.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    result = rows.select("id").join(linked, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.9; the first of each group is kept."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"), 0.9, "vec_id", "embedding")
