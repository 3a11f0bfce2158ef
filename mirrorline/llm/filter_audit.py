"""Audit how document filters interact: what each removes in every order, and its fair share of all removals.

A document is removed by a set of filters if it fails any of them, whatever their order.  So the removals of
all sets (2 to the number of filters) say everything: a filter's removals at a step are the difference
between two sets, and its Shapley value is a weighted sum over the sets.  The corpus is read once, and
only a count for each part and combination of failed filters goes on from there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.storage import quoted
from mirrorline.sources.files import read_table

MOST_FILTERS = 5
_SPACES = r"[\x20\x09-\x0D]+"


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, what each set's removals count in its Shapley value times n!.

    Shapley values are the additive fit to the removals of all sets, least squares under the Shapley kernel, that
    gives the set of all filters its exact value.  The fit is linear in the removals, so its normal equations are solved once, in
    fractions, for the removals as unknowns.  Bit i of a set's number says whether it holds filter i.
    """
    full = (1 << n) - 1
    held = [[s >> i & 1 for i in range(n)] for s in range(full + 1)]
    kernel = [Fraction(0)] * (full + 1)
    for s in range(1, full):
        size = sum(held[s])
        kernel[s] = Fraction(n - 1, math.comb(n, size) * size * (n - size))
    # One equation for each filter, then the constraint; the right sides are coefficients of the sets' removals.
    rows = []
    for i in range(n):
        left = [sum((kernel[s] * held[s][i] * held[s][j] for s in range(full)), Fraction(0)) for j in range(n)]
        rows.append(left + [Fraction(1)] + [kernel[s] * held[s][i] for s in range(full + 1)])
    rows.append([Fraction(1)] * n + [Fraction(0)] * (full + 1) + [Fraction(1)])
    for c in range(n + 1):
        pivot = next(r for r in range(c, n + 1) if rows[r][c] != 0)
        rows[c], rows[pivot] = rows[pivot], rows[c]
        rows[c] = [x / rows[c][c] for x in rows[c]]
        for r in range(n + 1):
            if r != c and rows[r][c] != 0:
                rows[r] = [x - rows[r][c] * y for x, y in zip(rows[r], rows[c])]
    scaled = [[x * math.factorial(n) for x in rows[i][n + 1 :]] for i in range(n)]
    return [[int(x) for x in row] for row in scaled]


def _steps(filters: Sequence[str]) -> Column:
    """Every step of every order: the order, the step, its filter's number, and the sets before and after it."""
    found = []
    for order in permutations(range(len(filters))):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            found.append(f"('{name}', {step}, {i}, {before}, {before | 1 << i})")
            before |= 1 << i
    return F.expr(f"cast(array({', '.join(found)}) as array<struct<filter_order: string, step: int, filter: int, before: int, after: int>>)")


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every step of every order, within each ``part``.

    ``filters`` and ``marks`` name Boolean columns: whether a document fails a filter, and whether its loss is counted apart.
    Null counts as false, and a null part as the empty string.  Filters have names of one letter, and there are at most five,
    since every order is listed.  Per part, order and step:

    kept: documents left after the step; removed: those it removes; redundant: those that fail its filter but went earlier;
    unique_fails: those that fail no other filter; ``<mark>_lost``: removed ones with the mark; shapley: what the filter
    removes, summed over all orders.  Without rows there are no parts and no output.
    """
    n = len(filters)
    if not 1 < n <= MOST_FILTERS or any(len(f) != 1 or not f.isalnum() for f in filters) or len(set(filters)) < n:
        raise ValueError(f"between 2 and {MOST_FILTERS} filters with different names of one letter are needed, not {list(filters)}")
    full = (1 << n) - 1
    failed = sum((F.when(F.col(quoted(f)), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = [F.count(F.lit(1)).alias("n0")] + [F.count_if(F.col(quoted(m))).alias(f"n{i}") for i, m in enumerate(marks, 1)]
    names = [f"n{i}" for i in range(len(marks) + 1)]
    cells = rows.select(F.coalesce(F.col(quoted(part)), F.lit("")).alias("part"), failed.alias("failed"), *[F.col(quoted(m)) for m in marks])
    cells = cells.groupBy("part", "failed").agg(*counts)

    # The removals of each set of filters.  The whole part is kept beside them, as set -1.
    sets = cells.select("part", *names, "failed", F.explode(F.sequence(F.lit(-1), F.lit(full))).alias("set"))
    removed = (F.col("set") == -1) | (F.col("failed").bitwiseAND(F.col("set")) != 0)
    sets = sets.groupBy("part", "set").agg(*[F.sum(F.when(removed, F.col(c)).otherwise(0)).alias(c) for c in names])
    by_part = sets.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("set", F.struct(*names)))).alias("lost"))

    lost = lambda which, name="n0": F.col("lost")[which][name]
    weights = shapley_weights(n)
    values = [sum((lost(F.lit(s)) * w for s, w in enumerate(row) if w), F.lit(0)) for row in weights]
    by_part = by_part.select("part", "lost", F.array(*values).alias("values"), F.explode(_steps(filters)).alias("at"))
    before, after = F.col("at.before"), F.col("at.after")
    own, gone = after - before, lost(after) - lost(before)
    return by_part.select(
        "part", "at.filter_order", "at.step",
        (lost(F.lit(-1)) - lost(after)).alias("kept"),
        gone.alias("removed"),
        (lost(own) - gone).alias("redundant"),
        (lost(F.lit(full)) - lost(F.lit(full) - own)).alias("unique_fails"),
        *[(lost(after, f"n{i}") - lost(before, f"n{i}")).alias(f"{m}_lost") for i, m in enumerate(marks, 1)],
        F.col("values")[F.col("at.filter")].alias("shapley"),
    )


def repeats_earlier_text(rows: DataFrame, key: str, digest: str) -> DataFrame:
    """Add ``repeated``: whether a row with a smaller ``key`` has the same ``digest``.

    Rows meet by digest and key together, so that a text with many copies is spread over all tasks.  A row without a key repeats nothing.
    """
    first = rows.groupBy(digest).agg(F.min(key).alias(key)).dropna(subset=[key]).withColumn("_first", F.lit(True))
    return rows.join(first, [digest, key], "left").withColumn("repeated", F.col("_first").isNull() & F.col(key).isNotNull()).drop("_first")


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five common filters interact within each source: few words (A), repetitive words (B), capitals (C), symbols (D), copies (E).

    Null texts count as empty.  A document with several rows in ``labels`` has a mark if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", text.alias("text"))
    words = F.filter(F.split("text", _SPACES), lambda w: w != "")
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    # Within a lambda the words are found once for both counts.
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    docs = docs.withColumn("n", counts[0])
    slim = docs.select(
        "doc_id", "source", F.sha2("text", 256).alias("digest"),
        (F.col("n.all") < 50).alias("A"), (100 * F.col("n.distinct") < 65 * F.col("n.all")).alias("B"),
        (100 * capitals > 5 * F.length("text")).alias("C"), F.col("text").rlike(r"[#$%&*|]").alias("D"),
    )
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = repeats_earlier_text(slim, "doc_id", "digest").withColumnRenamed("repeated", "E").join(labels, "doc_id", "left")
    return audit_filters(marked, "ABCDE", "source", ["good", "toxic"])
