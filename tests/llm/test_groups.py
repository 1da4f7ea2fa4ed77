"""Near-duplicate texts and vectors, and connected components, against brute force."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from dayclock.llm import embeddings, near_duplicates
from dayclock.llm.common import Workspace
from dayclock.llm.components import components


def grouped(ids, links):
    """Smallest id reachable from each id."""
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    random.Random(1).shuffle(chain)
    edges = [*chain, (100, 90), (100, 91), (92, 100), (5, 5)]
    found = components(Workspace(spark, "test"), spark.createDataFrame(edges, "a long, b long"), "c").collect()
    expected = grouped({x for e in edges[:-1] for x in e}, edges[:-1])
    assert sorted((r["id"], r["component"]) for r in found) == sorted(expected.items())


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up words: texts with edits of one to many words, copies and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows, number = [], 0
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 150]))]
        for edits in (0, 0, 1, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            rows.append((number, " ".join(copy)))
            number += 1
    odd = [None, "", " \n\t", "one", "ONE", "one two three", "One  Two\nthree", "É é", "é é", "a b c d e"]
    rows += [(1000 + i, t) for i, t in enumerate(odd)]
    return rows


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, texts, percent):
    found = near_duplicates.near_duplicate_groups(
        Workspace(spark, "test"), spark.createDataFrame(texts, "doc_id long, text string"), percent).collect()
    sets = {i: shingle_set(t) for i, t in texts}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    of = grouped(sets, links)
    assert sorted(map(tuple, found)) == sorted((i, len(s), of[i], of[i] == i) for i, s in sets.items())


def test_near_duplicates_in_chunks(spark, texts, monkeypatch):
    """Groups cut into many chunks give the same components."""
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = near_duplicates.near_duplicate_groups(Workspace(spark, "test"), docs, 85).collect()
    monkeypatch.setattr(near_duplicates, "CHUNK", 2)
    assert sorted(near_duplicates.near_duplicate_groups(Workspace(spark, "test"), docs, 85).collect()) == sorted(whole)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g", 1), (1, "a b c d e f g", 2), (2, "x", 3), (None, "x", 4), (5, None, 5), (6, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    kept = near_duplicates.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["kept"] for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert near_duplicates.drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_the_corpus_loses_copies_of_four_fifths(spark):
    """Two texts that share 82 of 100 shingles: near copies for the corpus, not for groups of 85%."""
    words = [f"w{i}" for i in range(95)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:86] + [f"x{i}" for i in range(9)]))],
                                 "doc_id long, text string")
    assert [r["doc_id"] for r in near_duplicates.drop_near_duplicates(spark, docs).collect()] == [1]
    assert near_duplicates.drop_near_duplicates(spark, docs, percent=85).count() == 2


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bounds_keep_similar_pairs(percent):
    """A pair at the threshold is given up, or meets in no band, in fewer than one of 10,000 cases."""
    t, rows = percent / 100, near_duplicates.band_rows(percent)
    assert (1 - t**rows)**(near_duplicates.HASHES // rows) < 1e-4
    for hashes, least in near_duplicates.checks(percent):
        given_up = sum(math.comb(hashes, m) * t**m * (1 - t)**(hashes - m) for m in range(least))
        assert given_up < 1e-4


# With two or four wide directions, each of as many blocks has cells.
@pytest.mark.parametrize("wide, directions", [(1, 3), (20, 3), (50, 2), (50, 4)])
def test_vector_links_equal_brute_force(spark, monkeypatch, wide, directions):
    rng = random.Random(5)
    base = [[rng.gauss(0, 1) * (wide if j < directions else 1) for j in range(12)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 1) * noise for x in base[i % 12]])
            for i in range(120) for noise in [rng.choice([0, 0.1, 0.3, 0.5])]]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11,
           [1.0, 2.0], [1.0, 2.1], [1e200] * 12, [3.0] * 12]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    monkeypatch.setattr(embeddings, "CHUNK", 50)
    found = embeddings.vector_links(Workspace(spark, "test"),
                                    spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    fine = {i: [x / max(map(abs, v)) for x in v] for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    dot = lambda x, y: sum(a * b for a, b in zip(x, y))
    links = [(a, b) for a, b in combinations(fine, 2) if len(fine[a]) == len(fine[b])
             and dot(fine[a], fine[b]) >= 0.9 * math.sqrt(dot(fine[a], fine[a]) * dot(fine[b], fine[b]))]
    of = grouped([i for i, _ in rows], links)
    count = {i: sum(i in pair for pair in links) for i, _ in rows}
    assert sorted(map(tuple, found)) == sorted((i, count[i], of[i], of[i] == i) for i, _ in rows)


@pytest.mark.parametrize("wide, blocks, cells", [(0, 2, False), (2, 2, True), (4, 4, True)])
def test_few_blocks_where_cells_do_not_separate(wide, blocks, cells):
    spread = np.where(np.arange(12) < wide, 50, 1)
    spaces = embeddings.fit_subspaces(embeddings.unit(np.random.default_rng(3).normal(size=(5000, 12)) * spread), 0.9)
    assert len(spaces.blocks) == blocks and all(spaces.axes) == cells
    together = np.hstack(spaces.blocks)
    assert np.allclose(together @ together.T, np.eye(12)) and sum(spaces.budgets) >= 2 - 2 * 0.9


def test_close_pairs_of_uneven_tiles(monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 4)
    values = np.random.default_rng(3).normal(size=(17, 2))
    x, y = values[:10], values[7:]
    found = [pair for i, j in embeddings.close_pairs(x, y, 0.5) for pair in zip(i.tolist(), j.tolist())]
    near = ((x[:, None] - y[None])**2).sum(axis=2) <= 0.5
    assert sorted(found) == list(zip(*map(np.ndarray.tolist, np.nonzero(near))))
    assert not any(len(i) for i, _ in embeddings.close_pairs(x, y[:0], 0.5))


def test_vector_links_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.vector_links(Workspace(spark, "test"), empty).count() == 0
