import hashlib
import random

import pytest
from pyspark.sql import functions as F

from mirrorline.llm import prefix_trie
from tests.llm.helpers import ODD_TEXTS, WORD

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_beginnings(conversations):
    """Every beginning of {id: [(role, text), ...]} and what it shares, from all members of each."""
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    below = {start: [0, 0, 0] for start in members}  # next turns, ends of branches, saved words
    found = {}
    for start in sorted(members, key=len, reverse=True):
        kids, leaves, saved = below[start]
        leaves = leaves or 1
        saved += (len(members[start]) - 1) * len(WORD.findall(start[-1][1])) if start else 0
        ends = ",".join(str(k) for k in sorted(members[start]) if len(conversations[k]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        found[min(members[start]), len(start)] = (parent, len(members[start]), kids, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        if start:
            up = below[start[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + leaves, up[2] + saved
    return found


def table(spark, conversations):
    rows = [(key, place, role, text) for key, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k,) for k in conversations], "conv_id long")


def found_in(rows):
    rows = rows.collect()
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_beginnings_equal_those_of_all_prefixes(spark, seed):
    # Made-up turns from a small choice, so that conversations part at every depth, continue each other and repeat.
    pick = random.Random(seed)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["", "a b", "c"]))
    conversations = {k * 40_000: [turn() for _ in range(pick.choice([0, 1, 2, 3, 9]))] for k in range(-3, 120)}
    long = [turn() for _ in range(70)]
    conversations |= {10**10 + k: long[: 5 * k] + [turn() for _ in range(k % 3)] for k in range(15)}
    conversations |= {10**11 + k: long for k in range(200)}
    assert found_in(prefix_trie.shared_beginnings(*table(spark, conversations))) == plain_beginnings(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, t) for t in ODD_TEXTS] + [(2, 1, "a", "bc"), (3, 1, "ab", "c"), (4, 1, "a", "bc"), (None, 1, "a", "bc"), (5, 2, "x", None), (5, None, "", "first")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("n", F.lit("clash")).withColumn("node", F.lit("clash"))
    found = found_in(prefix_trie.shared_beginnings(turns))
    assert found[1, 0][1:3] == (5, 4) and (1, len(ODD_TEXTS)) in found
    assert found[2, 1][1] == 2 and found[3, 1][1] == 1 and found[5, 2][0] == 5
    assert prefix_trie.shared_beginnings(turns.limit(0)).collect() == []
    only = prefix_trie.shared_beginnings(turns.limit(0), turns.select("conv_id")).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"], r["saved_tokens"]) for r in only] == [(1, 0, 5, 1, 0)]


def test_lookups_go_to_the_depth_with_most_trailing_zeros(spark):
    pairs = [(a, b) for b in range(1, 70) for a in range(b)]
    rows = spark.createDataFrame(pairs, "a int, b int").select("a", "b", prefix_trie._fattest(F.col("a"), F.col("b")).alias("f")).collect()
    assert all(r["f"] == max(range(r["a"] + 1, r["b"] + 1), key=lambda n: n & -n) for r in rows)
