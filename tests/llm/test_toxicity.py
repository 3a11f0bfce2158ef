import math
import random

import numpy as np
import pyarrow as pa
import pytest

from mirrorline.llm import toxicity
from mirrorline.llm.storage import materialize
from mirrorline.llm.text import texts_of
from tests.llm.helpers import ALPHANUMERIC, ASCII_LOWER, ODD_TEXTS, prose


def plain_grams(text):
    """Every byte of each distinct word and its end, with up to seven before it."""
    found = []
    for word in set(ALPHANUMERIC.findall((text or "").translate(ASCII_LOWER))):
        letters = b" " + word.encode() + b" "
        found += [letters[max(0, i - 7) : i + 1] for i in range(1, len(letters))]
    return found


def plain_ratios(docs):
    """Log-likelihood ratios by recursion over (text, label or None)."""
    cut = 0.9
    counts = {y: {} for y in (0, 1)}
    grams = set()
    for text, label in docs:
        grams |= set(plain_grams(text))
        for gram in plain_grams(text) if label is not None else ():
            counts[label][gram] = counts[label].get(gram, 0) + 1
    levels, last = {}, grams
    for width in (4, 2, 1):
        levels[width] = {}
        for gram in last:
            levels[width][gram[-width:]] = levels[width].get(gram[-width:], 0) + 1
        last = set(levels[width])

    def smooth(table, gram, lower):
        after = [n for g, n in table.items() if g[:-1] == gram[:-1]]
        return (max(table.get(gram, 0) - cut, 0) + cut * len(after) * lower) / sum(after) if after else lower

    def shared(gram, widths=(4, 2, 1)):
        lower = shared(gram, widths[1:]) if widths[1:] else 1 / 256
        return smooth(levels[widths[0]], gram[-widths[0] :], lower)

    return {g: math.log(smooth(counts[1], g, shared(g)) / smooth(counts[0], g, shared(g))) for g in grams}


def test_ratios_are_those_of_plain_models(spark):
    texts = ["Idiot idiots idiocy", "an idea of it", "ideal idiom", "été éteint", "an idiot", "x " * 50, None, "extraordinarily"]
    docs = [(k, t, [1, 0, 0, None, 1, 0, 1, None][k]) for k, t in enumerate(texts)]
    rows = spark.createDataFrame([((t or "").encode(), -1 if y is None else y) for _, t, y in docs], "text binary, kind int")
    found = {r["cell"]: r[f"r{toxicity._FOLDS}"] for r in toxicity._log_ratios(materialize(toxicity._count_grams(rows), "counts")).collect()}
    expected = plain_ratios([(t, y) for _, t, y in docs])
    cell = lambda gram: int(toxicity._cells(np.array([int.from_bytes(gram, "big")], np.uint64))[0])
    assert len(found) == len({cell(g) for g in expected}) == len(expected)
    for gram, ratio in expected.items():
        assert found[cell(gram)] == pytest.approx(ratio, abs=1e-5), gram


def test_held_out_accuracy_and_odd_rows(spark):
    # Invented words stand for abuse: each has one of three stems, with an ending that may not occur in training.
    pick = random.Random(7)
    ending = lambda: "".join(pick.choice("aeiounrst") for _ in range(pick.randrange(1, 5)))
    rows = []
    for k in range(400):
        words = [pick.choice(["lor", "mip", "sed", "dal", "quon"]) + ending() for _ in range(pick.randrange(20, 400))]
        for _ in range((1 + len(words) // 50) * (k % 4 == 0)):
            words.insert(pick.randrange(len(words)), pick.choice(["Zgrumf", "vrakk", "BLORG"]) + ending())
        rows.append((k, " ".join(words), int(k % 4 == 0), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, row string")
    labels = docs.select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs, labels.where(~toxicity.is_held_out()))
    tested = toxicity.score_toxicity(docs, model).where(toxicity.is_held_out()).collect()
    assert len(tested) > 50 and np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in tested]) > 0.95
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)] * 2 + [(None, "vrakken")], "doc_id long, text string")
    scores = toxicity.score_toxicity(odd, model).collect()
    assert len(scores) == 2 * len(ODD_TEXTS) + 1 and all(0 <= r["score"] <= 1 for r in scores)
    assert next(r["score"] for r in scores if r["doc_id"] is None) > 0.5 > next(r["score"] for r in scores if r["doc_id"] == 0)
    assert toxicity.score_toxicity(odd.limit(0), model).collect() == []
    with pytest.warns(UserWarning, match="both needed"):
        model = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert max(r["score"] for r in toxicity.score_toxicity(odd, model).collect()) < 1e-9


def test_features_do_not_depend_on_the_texts_beside():
    texts = [(t or "").encode() for t in ODD_TEXTS] + [" ".join(prose(3, 50)).encode()]
    ratios = np.random.Generator(np.random.PCG64(1)).normal(size=toxicity.CELLS).astype(np.float32)
    together = toxicity.text_features(texts_of(pa.array(texts, pa.binary())), ratios)
    for text, values in zip(texts, together):
        assert toxicity.text_features(texts_of(pa.array([text], pa.binary())), ratios)[0] == pytest.approx(values)
