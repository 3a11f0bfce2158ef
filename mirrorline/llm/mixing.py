"""Mix sources of documents to target sizes by thresholds on a hash of the document.

A document is taken once for every budget that its hash lies under.  To find the
threshold that meets a budget, sizes are summed by source and hash range: the
ranges below the threshold are known at once, and only the one that holds it is
divided further.  No documents are sorted, and the same documents are taken every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorline.llm.joins import sent_if_few
from mirrorline.llm.storage import materialize, packed, quoted, unpacked
from mirrorline.sources.files import read_table

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MOST_REPEATS = 2

_LEVEL_BITS = 10
_LEVELS = 5


def share_targets(sources: DataFrame, budget: Column, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight), one for each source.

    ``budget`` is shared by weight.  No source gets over ``most_repeats`` times its
    size; what it can't take is shared again among the rest.  The table has a row for each
    source, so the running sums over all of it stay small.  A weight of 0 gets nothing.
    """
    capped = sources.withColumn("_cap", F.col("source_size") * F.lit(float(most_repeats))).withColumn(
        "_fill", F.when(F.col("weight") > 0, F.col("_cap") / F.col("weight"))
    )
    order = Window.orderBy(F.col("_fill").asc_nulls_last(), F.col("source").asc_nulls_last())
    # At water level L a source gets the smaller of its cap and L * weight.
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = capped.withColumn("_level", F.when(F.col("_fill").isNotNull(), (budget - before) / weights))
    fits = F.when(F.col("_level") <= F.col("_fill"), F.struct("_fill", "source", "_level"))
    level = F.min(fits).over(Window.partitionBy())["_level"]
    target = F.when(F.col("_fill").isNull(), 0.0).otherwise(F.least(F.col("_cap"), F.coalesce(level * F.col("weight"), F.col("_cap"))))
    return levels.withColumn("target", F.greatest(target, F.lit(0.0))).drop("_cap", "_fill", "_level")


def _find_thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each row of (source, part) the hash below which the source's sizes add up to about ``part``."""
    bits = _LEVEL_BITS * _LEVELS
    found = budgets.select("source", F.col("part").alias("_left"), F.lit(0).cast("long").alias("_low"))
    for level in range(_LEVELS):
        width = 1 << (bits - _LEVEL_BITS * (level + 1))
        same = docs["source"].eqNullSafe(found["source"])
        inside = (docs["hash"] >= found["_low"]) & (docs["hash"] < found["_low"] + width * (1 << _LEVEL_BITS))
        histogram = (
            docs.join(found, same & inside)
            .groupBy(docs["source"], "_low", "_left", F.floor((docs["hash"] - found["_low"]) / width).alias("_bucket"))
            .agg(F.sum("size").alias("_size"))
        )
        up_to = F.sum("_size").over(Window.partitionBy("source").orderBy("_bucket"))
        steps = histogram.withColumn("_before", up_to - F.col("_size"))
        # The first range that reaches the budget holds the threshold; with none the whole range is taken.
        holds = F.when(F.col("_before") + F.col("_size") >= F.col("_left"), F.struct("_bucket", "_before", "_size"))
        found = materialize(
            steps.groupBy("source", "_low", "_left")
            .agg(F.min(holds).alias("_at"))
            .select(
                "source",
                (F.col("_left") - F.coalesce("_at._before", "_left")).alias("_left"),
                (F.col("_low") + F.coalesce("_at._bucket", F.lit(1 << _LEVEL_BITS)) * width).cast("long").alias("_low"),
                F.coalesce("_at._size", F.lit(0)).alias("_size"),
            ),
            "mix-thresholds",
        )
    # The last range is as narrow as one hash: it is taken if that comes nearer to the budget.
    return found.select("source", (F.col("_low") + F.when(F.col("_left") * 2 > F.col("_size"), 1).otherwise(0)).alias("threshold"))


def _sizes(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(quoted(text)), F.lit(WORDS)), F.lit(0)).cast("long")
    return materialize(docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(source)).alias("source"), size.alias("size"), _place(key).alias("hash")), "mix-sizes")


def _place(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(quoted(key))), 64 - _LEVEL_BITS * _LEVELS)


def _plan(sized: DataFrame, weights: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """For each source how often all its documents are taken, and the hash below which they are taken once more."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left")
    weighted = weighted.select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    targets = materialize(share_targets(weighted.withColumn("_budget", budget), F.col("_budget"), most_repeats).drop("_budget"), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("whole", whole).withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
    thresholds = _find_thresholds(sized, budgets.where("part > 0")).withColumnRenamed("source", "_source")
    return budgets.join(thresholds, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )


def _copies() -> Column:
    return (F.col("whole") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)).cast("int")


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                share: float = MIX_SHARE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document: (key, source, size, source_size, target, copies).

    A document's size is its number of words; null texts have none.  ``weights`` has
    (source, weight), one row for each source, null included; sources without a row get
    nothing.  The mix aims at ``share`` times the size of all documents.  Rows with the same
    key are taken equally often.  An empty table gives an empty mix.
    """
    sized = _sizes(docs, key, source, text)
    plan = _plan(sized, weights, share, most_repeats)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", _copies().alias("copies")
    )


def repeat_by_mix(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                  share: float = MIX_SHARE, most_repeats: int = MOST_REPEATS, copy: str = "copy") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it, numbered from 1 by ``copy``.

    Documents stay where they are; only the thresholds of the sources are sent to them.  A column named like ``copy`` is replaced.
    """
    plan = sent_if_few(materialize(_plan(_sizes(docs, key, source, text), weights, share, most_repeats), "mix-plan"))
    kept = [c for c in docs.columns if c != copy]
    rows = docs.select(packed(kept), F.col(quoted(source)).alias("source"), _place(key).alias("hash"))
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select("row", _copies().alias("copies")).where("copies > 0")
    return taken.select(*unpacked(kept), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy))


def repeating_weights(docs: DataFrame, source: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the distinct sources, by code point and null last, the ``weights`` in turn."""
    sources = docs.select(F.col(quoted(source)).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mix_sources(docs, repeating_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
