import pyarrow as pa
import pytest

from mirrorline.llm import text
from mirrorline.llm.components import connected_components
from tests.llm.helpers import ALPHANUMERIC, ASCII_LOWER, ODD_TEXTS, WORD, Groups


@pytest.mark.parametrize("separators, pattern", [(text.WHITESPACE, WORD), (text.NOT_ALPHANUMERIC, ALPHANUMERIC)])
def test_words_are_those_of_the_pattern(separators, pattern):
    texts = [t or "" for t in ODD_TEXTS]
    batch = text.texts_of(pa.array([t.encode() for t in texts], pa.binary()))
    words = text.split_words(batch, separators)
    found = [[] for _ in texts]
    for owner, start, end in zip(words.text, words.start, words.end):
        found[owner].append(text.LOWER[batch.data[start:end]].tobytes().decode())
    assert found == [pattern.findall(t.translate(ASCII_LOWER)) for t in texts]
    assert len(set(words.hash.tolist())) == len({w for f in found for w in f})


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    column = pa.array([b"alpha beta", b"beta " * 50 + b"alpha"], pa.binary())
    whole = text.split_words(text.texts_of(column), text.WHITESPACE).hash
    monkeypatch.setattr(text, "_HASH_BYTES", 16)
    assert (text.split_words(text.texts_of(column), text.WHITESPACE).hash == whole).all()
    assert whole[1] == whole[2] and whole[0] == whole[-1]


def test_slices_keep_all_rows_and_balance_bytes():
    batch = pa.RecordBatch.from_arrays([pa.array([b"x" * n for n in (5, 0, 30, 4, 4, 4)], pa.binary())], ["t"])
    parts = [p.column("t").to_pylist() for p in text.slices([batch], "t", 10)]
    assert [v for p in parts for v in p] == batch.column("t").to_pylist()
    assert all(len(p) == 1 or sum(map(len, p)) <= 10 for p in parts)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(59, 3), (1, 1), (5, 4), (4, 5), (5, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = Groups({n for link in links for n in link})
    for a, b in links:
        groups.link(a, b)
    assert found == {n: groups.find(n) for n in found} and len(found) == 85
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
