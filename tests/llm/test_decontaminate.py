import pytest

from mirrorline.llm.decontaminate import find_benchmark_passages
from tests.llm.helpers import ALPHANUMERIC, ASCII_LOWER, ODD_TEXTS, prose


def plain(text, items):
    words = ALPHANUMERIC.findall((text or "").translate(ASCII_LOWER))
    hit, found = set(), set()
    for name, item in items:
        parts = ALPHANUMERIC.findall((item or "").translate(ASCII_LOWER))
        for k in range(max(1, len(parts) - 9) if parts else 0):
            window = parts[k : k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(name))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_against_all_windows(spark, block_bytes):
    items = [(1, " ".join(prose(1, 25))), (2, " ".join(prose(2, 10)).upper() + "!"), (10, " ".join(prose(2, 10))), (3, "two words"), (4, None), (5, "--"), (6, "solo9"), (7, "the " * 14)]
    passage = prose(1, 25)
    docs = [" ".join(prose(50, 30) + passage[3:15] + prose(51, 9) + passage[:9]), " ".join(passage[:9]), "Two-Words, two\nwords", "the " * 40, "solo9", ", ".join(prose(2, 10)), "solo90"] * 2
    docs += ODD_TEXTS
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(docs)], "doc_id long, text string, row string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in find_benchmark_passages(table, benchmark, block_bytes=block_bytes).collect()}
    assert len(found) == len(docs)
    for i, text in enumerate(docs):
        n, hit, names = plain(text, items)
        covered = [w for h in found[i]["hits"] for w in range(h["start"], h["start"] + h["length"])]
        assert (found[i]["n_words"], covered, found[i]["items"], found[i]["row"]) == (n, sorted(hit), names, "clash")


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["hits"], r["items"]) for r in find_benchmark_passages(docs, items).collect()] == [(2, [], [])]
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
