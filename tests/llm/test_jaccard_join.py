import itertools

import numpy as np
import pytest

from mirrorline.llm.jaccard_join import choose_matches, link_similar
from tests.llm.helpers import ASCII_LOWER, ODD_TEXTS, WORD, Groups, prose


def sets(text, width):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def edited(seed, edits, words=150):
    text = prose(seed, words)
    for k in range(edits):
        text[(k * 37 + edits * 11) % words] = f"edit{seed}x{edits}x{k}"
    return " ".join(text)


@pytest.mark.parametrize("percent, width", [(90, 3), (80, 5)])
def test_against_all_pairs(spark, percent, width):
    texts = [edited(seed, edits) for seed in range(4) for edits in range(9)] + [edited(0, 1).upper()] * 3 + [edited(1, 0) + " more words"]
    texts += [" ".join(prose(9, 60)[k:]) for k in range(0, 12, 2)] + ODD_TEXTS + ["one  TWO", "a b c d e f", "a b c d e g"]
    found = {r["doc_id"]: r for r in link_similar(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int"), percent, width).collect()}
    held, groups = [sets(t, width) for t in texts], Groups(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if held[a] and held[b] and 100 * len(held[a] & held[b]) >= percent * len(held[a] | held[b]):
            groups.link(a, b)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(held[i]), groups.find(i)) for i in range(len(texts))}


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string"), 90, 3).collect() == []


def test_costly_prefixes_are_lengthened():
    assert choose_matches(np.full(100, 50), 11, 6) == 6
    assert choose_matches(np.array([1, 1, 900000, 900000]), 2, 3) == 1
