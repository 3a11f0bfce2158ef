import numpy as np

from mirrorline.llm import vector_dedup
from tests.llm.helpers import Groups


def expected(rows, threshold):
    units = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links, groups = {i: 0 for i, _ in rows}, Groups([i for i, _ in rows])
    for a in units:
        for b in units:
            if a != b and len(units[a]) == len(units[b]) and units[a] @ units[b] >= threshold:
                links[a] += 1
                groups.link(a, b)
    return {(i, links[i], groups.find(i), groups.find(i) == i) for i in links}


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "_BLOCK_ROWS", 16)  # so that buckets here take several blocks
    pick = np.random.Generator(np.random.PCG64(5))
    rows = []
    for center in pick.normal(size=(12, 24)):
        rows += [(center + pick.normal(size=24) * 0.08).tolist() for _ in range(40)]
    rows += [rows[0]] * 30 + [[3 * x for x in rows[1]]] + pick.normal(size=(100, 24)).tolist()
    rows += [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e-200] * 24, [1e200] * 24]
    rows = list(enumerate(rows))
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = {tuple(r) for r in vector_dedup.link_vectors(table, 0.9, "id", "v").collect()}
    want = expected([r for r in rows if r[1] is None or not any(x and abs(x) in (1e-200, 1e200) for x in r[1])], 0.9)
    exact, all_links = found & want, sum(r[1] for r in want)
    assert len(exact) > 0.9 * len(want) and sum(r[1] for r in found) >= 0.99 * all_links
    tiny, huge = len(rows) - 2, len(rows) - 1
    assert {r for r in found if r[0] in (tiny, huge)} == {(tiny, 1, tiny, True), (huge, 1, tiny, False)}


def test_empty_table(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "id long, v array<float>"), 0.9, "id", "v").collect() == []


def test_recall_right_at_the_threshold():
    pick = np.random.Generator(np.random.PCG64(6))
    a, b = pick.normal(size=(2, 400, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    tables = vector_dedup.tables_for(0.9, 0.9)
    same = vector_dedup.bucket_ids(a, tables) == vector_dedup.bucket_ids(0.9 * a + np.sqrt(1 - 0.81) * b, tables)
    assert same.any(1).mean() > 0.85
