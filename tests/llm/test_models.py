"""Held-out accuracy of the language and quality models on rows that the test builds."""

from __future__ import annotations

import numpy as np
from edgewatch.llm.language import identify, learn_languages
from edgewatch.llm.quality_model import Network, forward, gradients, learn_quality, score_quality, scores, train
from edgewatch.llm.columns import Texts
from textrows import ODD_TEXTS, SCHEMA, documents, prose
import pyarrow as pa


def spoken(spark, start, count):
    """Two made-up languages with sounds of their own."""
    swap = str.maketrans("aeioustnrl", "äyüömpkgbd")
    rows = [(n, prose(n, 25).translate(swap) if n % 2 else prose(n, 25), "bb" if n % 2 else "aa", None, 0) for n in range(start, start + count)]
    return spark.createDataFrame(rows, SCHEMA)


def test_languages_of_held_out_texts(spark):
    trees = learn_languages(spoken(spark, 0, 60))
    rows = identify(spoken(spark, 1000, 40), trees).collect()
    assert all(r.lang_pred == ("bb" if r.doc_id % 2 else "aa") and 0.5 < r.score <= 1 for r in rows)


def test_texts_without_letters_and_models_without_languages(spark):
    trees = learn_languages(spoken(spark, 0, 10))
    found = {r.doc_id: r for r in identify(documents(spark, ODD_TEXTS), trees).collect()}
    undefined = [n for n, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")]
    assert [n for n in found if found[n].lang_pred == "und"] == undefined
    nothing = learn_languages(spoken(spark, 0, 10).limit(0))
    assert {(r.lang_pred, r.score) for r in identify(documents(spark, ["abc"]), nothing).collect()} == {("und", 0.0)}


def test_quality_of_held_out_texts(spark):
    texts = [prose(n, 60) if n % 3 else prose(n, 60).replace(" ", "## ") for n in range(150)]
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(100)], "doc_id long, quality int")
    rows = score_quality(frame, learn_quality(frame, labels)).where("doc_id >= 100").collect()
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in rows]) > 0.95


def test_scores_do_not_depend_on_neighbours_and_cover_the_end():
    net = train(["good text here"] * 4 + ["#### ## ###"] * 4, np.array([1, 1, 1, 1, 0, 0, 0, 0], np.float32), steps=9)
    texts = [t or "" for t in ODD_TEXTS] + ["a" * 3000, "a" * 3000 + "#"]
    alone = [forward(Texts(pa.array([t])), net).score[0] for t in texts]
    assert np.allclose(alone, forward(Texts(pa.array(texts)), net).score, atol=1e-5)
    assert alone[-1] != alone[-2]


def test_long_texts_are_scored_in_parts():
    net = train(["good text here", "#### ## ###"], np.array([1, 0], np.float32), steps=3)
    texts = Texts(pa.array(["", "short", "a text of some length " * 60_000, None, "q" * 512]))
    assert (scores(texts, net) == forward(texts, net).score).all()


def test_gradients_equal_differences():
    net = train(["ab cd", "## #"], np.array([1, 0], np.float32), steps=3)
    net = Network(*(x.astype(np.float64) for x in net))
    texts, label = Texts(pa.array(["ab ## cd" * 90, "xy"])), np.array([0.0, 1.0])

    def loss():
        score = forward(texts, net).score
        return -np.sum(np.log(np.where(label, score, 1 - score)))

    seen = forward(texts, net)
    slopes = gradients(net, seen, seen.score - label)
    for part, at in ((0, (1, ord("#"), 3)), (1, (2,)), (2, (4,)), (3, (0,))):
        before = net[part][at]
        net[part][at] = before + 1e-6
        high = loss()
        net[part][at] = before - 1e-6
        low = loss()
        net[part][at] = before
        assert abs((high - low) / 2e-6 - slopes[part][at]) < 1e-4
