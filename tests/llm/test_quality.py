import itertools

import numpy as np
import pytest

from mirrorline.llm import quality
from tests.llm.helpers import ODD_TEXTS, prose


def test_marginals_are_those_of_all_labellings():
    odds, bond = np.array([1.5, -0.7, 0.2, -2.0, 0.9]), 0.8
    weights = {y: np.exp(odds @ y + bond * sum(a == b for a, b in zip(y, y[1:]))) for y in itertools.product([0, 1], repeat=5)}
    expected = sum(np.array(y) * w for y, w in weights.items()) / sum(weights.values())
    assert quality.chain_marginals(odds, bond) == pytest.approx(expected)
    assert np.isfinite(quality.chain_marginals(np.array([900.0, -900.0]), 50.0)).all()


def test_gradient_is_the_slope_of_the_likelihood():
    pick = np.random.Generator(np.random.PCG64(2))
    block, label = pick.normal(size=(3, 4, 2)), np.array([1.0, 0.0, 1.0])
    mask = np.arange(4) < np.array([[4], [2], [1]])

    def loss(values):
        total = 0.0
        for x, on, y in zip(block, mask, label):
            odds = x[on] @ values[:2]
            score = lambda s: odds @ np.array(s) + values[2] * sum(a == b for a, b in zip(s, s[1:]))
            total += np.log(sum(np.exp(score(s)) for s in itertools.product([0, 1], repeat=len(odds)))) - score([int(y)] * len(odds))
        return total

    at, step = np.array([0.3, -0.2, 0.5]), 1e-5
    expected = [(loss(at + step * e) - loss(at - step * e)) / (2 * step) for e in np.eye(3)]
    assert quality._slope(block, mask, label, at[:2], at[2]) == pytest.approx(expected, abs=1e-4)


def test_held_out_accuracy_and_odd_rows(spark):
    good = [(i, ". ".join(" ".join(prose(i * 10 + k, 12)) for k in range(5)) + ("\n" + " ".join(prose(i, 30))) * (i % 4), 1) for i in range(120)]
    bad = [(200 + i, "\n".join(" | ".join(prose(i, 6)).upper() + " $$$ ###" for _ in range(1 + i % 5)), 0) for i in range(120)]
    rows = [(i, t, y, "clash") for i, t, y in good + bad]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, row string")
    labels = docs.select("doc_id", "quality")
    model = quality.learn_quality(docs, labels.where(~quality.is_held_out()))
    tested = quality.score_quality(docs, model).where(quality.is_held_out()).collect()
    assert len(tested) > 30 and np.mean([(r["score"] >= 0.7) == (r["quality"] == 1) for r in tested]) > 0.95
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)] * 2, "doc_id long, text string")
    scores = quality.score_quality(odd, model).collect()
    assert len(scores) == 2 * len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in scores)
    assert len({(r["doc_id"], round(r["score"], 9)) for r in scores}) == len(ODD_TEXTS)
    assert quality.score_quality(odd.limit(0), model).collect() == []
    with pytest.warns(UserWarning, match="no labelled documents"):
        model = quality.learn_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(odd, model).collect()} == {1.0}
