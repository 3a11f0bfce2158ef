"""Find what conversations begin with in common, with a compacted trie of their turns.

Shared beginnings need to be computed, cached or trained on only once.  The trie says where they are, how many
conversations share them and how many words that saves.

A node of the compacted trie stands for a run of turns without a branch.  It is found by its handle: the beginning of the
conversation up to the depth in its run that has the most trailing zeros in binary.  A conversation finds the run where it
leaves the trie by a binary search over such depths, so a conversation of a thousand turns needs ten lookups at most.  Conversations are
inserted in batches: all look for their exits at once, one for each new branch is inserted, and the others look again.

Beginnings are known by digests of 128 bits.  Texts are read once and never travel further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorline.llm.storage import map_batches, materialize, quoted

_ROOT = bytes(16)
_WORDS = r"[\x20\x09-\x0D]+"
_ID_BITS = 16


def _fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] with the most trailing zeros in binary."""
    zeros = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, zeros), zeros)


def _number(column: Column) -> Column:
    return F.unhex(F.lpad(F.hex(column), 16, "0"))


def turn_sequences(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv_id, depth, keys, words): per conversation a digest of each of its beginnings, and the words in it, starting with none."""
    said = [F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")) for c in (role, text)]
    # The length keeps a role apart from the text after it.
    digest = F.unhex(F.sha2(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said), 256))
    words = F.size(F.filter(F.split(said[1], _WORDS), lambda w: w != "")).cast("long")
    rows = turns.select(F.col(quoted(conversation)).cast("long").alias("conv_id"), F.col(quoted(turn)).alias("turn"), digest.alias("said"), words.alias("words"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    rows = rows.where(F.col("conv_id").isNotNull()).withColumn("depth", F.row_number().over(ordered))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = [_number(F.bit_xor(F.xxhash64(F.lit(seed), "depth", "said")).over(so_far)) for seed in (1, 2)]
    rows = rows.select("conv_id", F.struct("depth", F.concat(*halves).alias("key"), F.sum("words").over(so_far).alias("words")).alias("at"))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return found.select("conv_id", F.size("at").alias("depth"), F.col("at.key").alias("keys"), F.concat(F.array(F.lit(0).cast("long")), F.col("at.words")).alias("words"))


def _node(node: Column, parent: Column, above: Column, depth: Column, keys: Column, words: Column) -> list[Column]:
    """A run of turns after depth ``above``; ``words`` begins with the count at that depth, ``keys`` one later."""
    return [node.alias("node"), parent.alias("parent"), above.alias("above"), depth.alias("depth"), keys.alias("keys"), words.alias("words")]


def _exits(waiting: DataFrame, trie: DataFrame, deepest: int) -> DataFrame:
    """Where each sequence leaves the trie: the run it is in (null at a node's end), and the depth up to which they agree.

    No node is deeper than ``deepest``, so as many lookups are enough as that number has binary digits.
    """
    keys = F.col("keys")
    runs = trie.where("depth > 0")
    at = _fattest(F.col("above"), F.col("depth")) - F.col("above")
    handles = runs.select(F.element_at("keys", at).alias("handle"), F.col("node").alias("hit"), F.col("above").alias("hit_above"), F.col("depth").alias("hit_depth"))
    found = waiting.withColumns({"low": F.lit(0), "high": F.col("depth"), "last": F.lit(_ROOT), "start": F.lit(0)})
    for _ in range(deepest.bit_length()):
        open_, low, high = F.col("low") < F.col("high"), F.col("low"), F.col("high")
        middle = F.when(open_, _fattest(low, high)).otherwise(F.col("depth"))
        found = found.withColumn("middle", middle).withColumn("probe", F.element_at("keys", F.col("middle")))
        found = found.join(handles, F.col("probe") == F.col("handle"), "left")
        hit = open_ & F.col("hit").isNotNull()
        found = found.select(
            *waiting.columns,
            F.when(hit, F.col("hit_depth")).otherwise(low).alias("low"),
            F.when(open_ & ~hit, F.col("middle") - 1).otherwise(high).alias("high"),
            F.when(hit, F.col("hit")).otherwise(F.col("last")).alias("last"),
            F.when(hit, F.col("hit_above")).otherwise(F.col("start")).alias("start"),
        )
    # The last run found is either followed to its end, and a run below it may go on, or left on the way.
    passed = (F.col("low") == 0) | F.coalesce(F.get(keys, F.col("low") - 1) == F.col("last"), F.lit(False))
    found = found.withColumn("start", F.when(passed, F.col("low")).otherwise(F.col("start"))).withColumn("probe", F.coalesce(F.get(keys, F.col("start")), F.col("key")))
    run = runs.select(F.element_at("keys", 1).alias("first"), F.col("node").alias("run"), F.col("depth").alias("run_depth"), F.col("keys").alias("run_keys"))
    found = found.join(run, (F.col("probe") == F.col("first")) & (F.col("start") < F.col("depth")), "left")
    common = F.size(F.array_intersect(F.slice("keys", F.col("start") + 1, F.size("run_keys")), F.col("run_keys")))
    return found.select(*waiting.columns, "run", "run_depth", (F.col("start") + F.when(F.col("run").isNull(), 0).otherwise(common)).alias("exit"))


def _split(trie: DataFrame, exits: DataFrame) -> DataFrame:
    """Cut runs at the depths where sequences leave them or end in them."""
    cuts = exits.where("exit < run_depth").groupBy(F.col("run").alias("node")).agg(F.collect_set("exit").alias("cuts"))
    rows = trie.join(cuts, "node", "left").withColumn("bounds", F.array_sort(F.concat(F.array("above", "depth"), F.coalesce("cuts", F.array().cast("array<int>")))))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.size("bounds") - 1)).alias("piece"))
    low, high = F.element_at("bounds", F.col("piece")), F.element_at("bounds", F.col("piece") + 1)
    start, size = low - F.col("above"), high - low
    return rows.select(*_node(
        F.element_at("keys", start + size), F.when(start == 0, F.col("parent")).otherwise(F.get("keys", start - 1)), low, high,
        F.slice("keys", start + 1, size), F.slice("words", start + 1, size + 1),
    ))


def build_trie(sequences: DataFrame) -> DataFrame:
    """The compacted trie of distinct sequences (key, depth, keys, words).

    One row for each node: its ``parent``, the depths after ``above`` and up to ``depth`` that it spans, and their digests and word counts.
    Nodes end where sequences part or end.  The root has depth 0 and no parent.

    Of the sequences that start the same new branch, one is chosen by its hash.  It likely belongs to the
    largest part of what is still to come, so the number of batches grows with the logarithm of the table.
    """
    spark = sequences.sparkSession
    zero = F.lit(0).cast("long")
    trie = spark.range(1).select(*_node(F.lit(_ROOT), F.lit(None).cast("binary"), F.lit(-1), F.lit(0), F.array(F.lit(_ROOT)), F.array(zero, zero)))
    waiting, reach = sequences, 0
    while not waiting.isEmpty():
        exits = materialize(_exits(waiting, trie, reach), "exits")
        going_on = exits.where("exit < depth").withColumn("branch", F.get("keys", F.col("exit")))
        row = F.struct("key", "depth", "keys", "words", "exit")
        chosen = materialize(going_on.groupBy("branch").agg(F.min_by(row, F.struct(F.xxhash64("key"), "key")).alias("row")).select("row.*"), "branches")
        left_at, long = F.col("exit"), F.col("depth") - F.col("exit")
        parent = F.when(left_at == 0, F.lit(_ROOT)).otherwise(F.get("keys", left_at - 1))
        new = chosen.select(*_node(F.col("key"), parent, left_at, F.col("depth"), F.slice("keys", left_at + 1, long), F.slice("words", left_at + 1, long + 1)))
        trie = materialize(_split(trie, exits).unionByName(new), "trie")
        waiting = materialize(going_on.select(*waiting.columns).join(chosen.select("key"), "key", "left_anti"), "waiting")
        reach = reach or sequences.agg(F.max("depth")).first()[0]
    return trie


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """Add up ``n``, ``leaves``, ``weighted`` and ``run_words`` over each node's subtree, and take the least ``least``.

    Totals reach twice as far down in each round: those of the nodes that lie as deep below as the last round reached are added.
    """
    sums = ["n", "leaves", "weighted", "run_words"]
    totals = nodes.select("node", "least", *sums)
    links = nodes.where("parent is not null").select("node", F.col("parent").alias("up"))
    while not links.isEmpty():
        below = links.join(totals, "node").groupBy(F.col("up").alias("node")).agg(F.min("least").alias("_least"), *[F.sum(c).alias(f"_{c}") for c in sums])
        added = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]
        totals = materialize(totals.join(below, "node", "left").select("node", F.least("least", "_least").alias("least"), *added), "totals")
        further = links.select(F.col("node").alias("up"), F.col("up").alias("next"))
        links = materialize(links.join(further, "up").select("node", F.col("next").alias("up")), "links")
    return totals


def _hash_of_ids(members: DataFrame) -> DataFrame:
    """(node, ends_sha256) over (node, conv_id): the SHA-256 of each node's ids in ascending order, joined by commas.

    Ids are joined in ranges of 65,536 first.  The ranges of a node then pass through its hash one by one, so a node with very many ids needs no memory for them.
    """
    parts = members.groupBy("node", F.shiftright("conv_id", _ID_BITS).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    parts = parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            nodes, hashes = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    state.update(b",")
                else:
                    if last is not None:
                        nodes.append(last)
                        hashes.append(state.hexdigest())
                    last, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return map_batches(parts, digest, "node binary, ends_sha256 string")


def shared_beginnings(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every beginning that conversations have, with what they share.

    A row stands for a sequence of ``depth`` turns (role, text), and its members are the conversations that begin with it:
    conv_id: smallest member; parent_conv_id: that of the sequence without its last turn; n_convs: members; n_children: different next turns;
    n_leaves: sequences below it (or itself) that nobody continues; saved_tokens: words that need not be repeated, if each turn below it (or its last)
    is kept once for all conversations that share it; ends_sha256: SHA-256 of the ids of conversations that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, nulls first, and equal ones by content.  Null roles and texts count as empty, and rows without a conversation are left out.
    ``conversations`` may name further ones, without turns; they end at depth 0.  Without any conversation the result is empty.
    """
    found = materialize(turn_sequences(turns, conversation, turn, role, text).withColumn("key", F.element_at("keys", -1)), "sequences")
    members = found.select("conv_id", F.col("key").alias("node"))
    if conversations is not None:
        ids = conversations.select(F.col(quoted(conversation)).cast("long").alias("conv_id")).dropna().distinct()
        members = members.unionByName(ids.join(found.select("conv_id"), "conv_id", "left_anti").withColumn("node", F.lit(_ROOT)))
    members = materialize(members, "members")

    distinct = found.groupBy("key").agg(F.min("conv_id").alias("conv_id"))
    sequences = found.join(distinct.select("conv_id"), "conv_id", "left_semi").select("key", "depth", "keys", "words")
    trie = build_trie(materialize(sequences, "distinct-sequences"))

    ends = members.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    children = trie.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = trie.join(ends, "node", "left").join(children, "node", "left").fillna(0, ["n", "n_children"])
    last, before = F.element_at("words", -1), F.element_at("words", 1)
    nodes = nodes.withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "weighted": F.col("n") * last, "run_words": last - before})
    nodes = materialize(nodes, "nodes")
    totals = _subtree_totals(nodes)

    up = totals.select(F.col("node").alias("parent"), F.col("least").alias("parent_least"))
    rows = nodes.select("node", "parent", "above", "depth", "words", "n_children", F.col("run_words").alias("own_words")).join(totals, "node").join(up, "parent", "left")
    rows = rows.join(_hash_of_ids(members), "node", "left").where("n > 0")
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("depth") - F.col("above"))).alias("step"))
    here, ends_here = F.get("words", F.col("step")), F.col("above") + F.col("step") == F.col("depth")
    # All words that members say after this depth, less one copy of each run below, and what its own last turn saves.
    below = F.col("weighted") - F.col("n") * here - (F.col("run_words") - F.col("own_words")) - (F.element_at("words", -1) - here)
    own = (F.col("n") - 1) * (here - F.get("words", F.col("step") - 1))
    return rows.select(
        F.col("least").alias("conv_id"),
        (F.col("above") + F.col("step")).cast("long").alias("depth"),
        F.when(F.col("step") == 1, F.col("parent_least")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(ends_here, F.col("n_children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (below + own).alias("saved_tokens"),
        F.coalesce(F.when(ends_here, F.col("ends_sha256")), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
