"""Near copies of texts and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from edgewatch.llm import near_texts, near_vectors
from edgewatch.llm.components import connected
from textrows import ODD_TEXTS, documents, prose


def classes(ids, linked):
    """The smallest id that each id reaches."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in linked[i]:
                if least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def shingle_set(text):
    words = (text or "").encode().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("block_rows", [800, 7])
def test_texts_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_texts, "BLOCK_ROWS", block_rows)
    draw = random.Random(4)
    texts = []
    for n in range(12):
        words = prose(n, 90).split()
        for _ in range(draw.randrange(1, 14)):
            copy = [f"w{draw.randrange(999)}" if draw.random() < 0.012 else w for w in words]
            texts.append(" ".join(copy))
    texts += [*texts[:3], *ODD_TEXTS, "one two", "one two"]
    sets = [shingle_set(t) for t in texts]

    def near(a: set, b: set) -> bool:
        return bool(a and b) and len(a & b) >= 0.8 * len(a | b)

    linked = {i: [j for j in range(len(texts)) if j != i and near(sets[i], sets[j])] for i in range(len(texts))}
    least = classes(range(len(texts)), linked)
    rows = near_texts.group_near_texts(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_links, r.class_id) for r in rows} == {i: (len(linked[i]), least[i]) for i in linked}
    kept = near_texts.keep_one_of_each(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(least.values())


def test_one_row_stays_of_rows_that_repeat_id_and_text(spark):
    frame = documents(spark, [prose(1, 40), prose(2, 40), prose(1, 40), None])
    lost = frame.where("doc_id = 1").selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars")
    kept = near_texts.keep_one_of_each(frame.union(frame).union(frame.where("doc_id = 0")).union(lost).union(lost))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 1, 3]
    assert kept.where("doc_id is null").count() == 2


def test_texts_without_rows_or_ids(spark):
    frame = documents(spark, ["a b c d e f"] * 2).selectExpr("cast(null as long) doc_id", "text", "1 as head", "2 as component")
    assert [(r.n_links, r.class_id) for r in near_texts.group_near_texts(frame).collect()] == [(0, None)] * 2
    assert near_texts.group_near_texts(frame.limit(0)).count() == 0


@pytest.mark.parametrize("shard_rows", [1000, 40])
def test_vectors_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", shard_rows)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(30, 16))
    vectors = (centres[draw.integers(0, 30, 400)] + draw.normal(size=(400, 16)) * draw.choice([0.05, 0.25], (400, 1))).tolist()
    vectors += [vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[0.0] * 15]]
    rows = [(n, v) for n, v in enumerate(vectors + odd)]
    found = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {r.vec_id: r for r in found.collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    linked = {n: [int(j) for j in np.flatnonzero(close[n]) if j != n] for n in range(len(vectors))}
    links = np.array([found[n].n_links for n in linked])
    truth = np.array([len(x) for x in linked.values()])
    assert (links <= truth).all() and links.sum() >= 0.97 * truth.sum()
    least = classes(range(len(vectors)), linked)
    assert np.mean([found[n].component_id == least[n] and found[n].kept == (least[n] == n) for n in linked]) > 0.97
    for n in range(len(vectors), len(rows)):
        assert (found[n].n_links, found[n].component_id, found[n].kept) == (0, n, True)


def audited(spark, vectors, links):
    heads = spark.createDataFrame([(n, 1, v) for n, v in enumerate(vectors.tolist())], "vec_id long, copies long, embedding array<double>")
    found = spark.createDataFrame([(n, k, n) for n, k in enumerate(links)], "vec_id long, links long, root long")
    return near_vectors.audit(heads, found, 0.95, vectors.shape[1])


def test_audit_notices_lost_links_of_small_groups(spark):
    draw = np.random.default_rng(3)
    pairs = np.repeat(np.eye(51)[1:], 2, axis=0)
    vectors = np.concatenate([np.repeat(np.eye(51)[:1], 100, axis=0), pairs]) + draw.normal(size=(200, 51)) * 0.001
    assert audited(spark, vectors, [99] * 100 + [0] * 100) == pytest.approx(0.5)


def test_audit_draws_until_vectors_have_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "AUDIT_ROWS", 4)
    vectors = np.random.default_rng(5).normal(size=(200, 40))
    assert audited(spark, vectors, [0] * 200) == 1
    vectors[150] = vectors[20] * 2
    assert audited(spark, vectors, [0] * 200) == 0


def test_search_widens_while_recall_falls_short(spark, monkeypatch):
    """A small table has one shard, so its search expands more of the graph each time."""
    tried, search = [], near_vectors.search_shards

    def recorded(heads, centres, overlap, similarity, width, slack=near_vectors.SLACK):
        tried.append((overlap, slack))
        return search(heads, centres, overlap, similarity, width, slack)

    recalls = iter([0.5, 0.9, 1.0])
    monkeypatch.setattr(near_vectors, "search_shards", recorded)
    monkeypatch.setattr(near_vectors, "audit", lambda *_: next(recalls))
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.01]), (2, [0.0, 1.0])]
    found = near_vectors.link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    assert tried == [(1, near_vectors.SLACK), (1, 4 * near_vectors.SLACK), (1, 16 * near_vectors.SLACK)]


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>, links int")
    assert near_vectors.link_vectors(nothing).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (200, 190), (200, 190)]
    found = {r.id: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100) | {190: 190, 200: 190}
