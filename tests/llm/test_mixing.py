import pytest

from mirrorline.llm.mixing import mix_sources, repeating_weights
from tests.llm.helpers import ODD_TEXTS, WORD


def fill(sizes, weights, budget):
    """Share by weight, again and again, until no source is over twice its size."""
    targets, free = {}, dict(weights)
    while free:
        level = (budget - sum(targets.values())) / sum(free.values())
        over = [s for s in free if level * free[s] > 2 * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in free.items()}
        for s in over:
            targets[s] = 2 * sizes[s]
            del free[s]
    return targets


def test_targets_and_taken_words(spark):
    rows = [(i, "big" if i % 3 == 0 else [None, "", "a", "Z", "é"][i % 5], "w " * (1 + i * 7 % 40)) for i in range(3000)]
    rows += [(5000 + i, "odd", t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = {r[0]: r[1] for r in repeating_weights(docs).collect()}
    assert weights == {"": 5.0, "Z": 2.0, "a": 1.0, "big": 5.0, "odd": 2.0, "é": 1.0, None: 5.0}
    first, again = (mix_sources(docs, repeating_weights(docs)).collect() for _ in range(2))
    assert sorted(first) == sorted(again) and len(first) == len(rows)
    sizes, taken = dict.fromkeys(weights, 0), dict.fromkeys(weights, 0)
    words = {i: len(WORD.findall(t or "")) for i, _, t in rows}
    for r in first:
        assert r["size"] == words[r["doc_id"]] and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    targets = fill(sizes, weights, 1.5 * sum(sizes.values()))
    for r in first:
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - targets[s]) <= 40 for s in targets if s != "odd")


def test_empty_tables_texts_and_repeated_rows(spark):
    schema = "doc_id long, source string, text string, size string"
    none = spark.createDataFrame([], schema)
    assert mix_sources(none, repeating_weights(none)).collect() == []
    blank = spark.createDataFrame([(1, "a", None, "clash"), (2, None, " ", "clash")], schema)
    assert {(r["doc_id"], r["size"], r["target"], r["copies"]) for r in mix_sources(blank, repeating_weights(blank)).collect()} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}
    same = spark.createDataFrame([(1, "a", "x y", "clash")] * 4, schema)
    assert len({r["copies"] for r in mix_sources(same, repeating_weights(same)).collect()}) == 1
