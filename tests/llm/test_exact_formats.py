"""Token ids, data-set manifests and repaired conversations against plain versions of each.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import heapq
import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dayclock.llm import dialogue, manifest, tokens
from dayclock.llm.common import Workspace


# -- tokens ------------------------------------------------------------------
TEXTS = [None, "", " ", "Hello, it's me.\n\n\nI've  1,000 words\t\t", "naïve café 東京都 🙂🙂 <|endoftext|>", "x" * 700,
         "don't " * 150 + "  \n \n" + "end", "\n\n\nb " * 90, "a  b   c    " * 60, "東京" * 400]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return tokens.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS))


def test_chunked_ids_are_those_of_whole_texts(spark, vocabulary):
    rng = random.Random(3)
    parts = ["word", " word", "'s", "'", " ", "  ", "\n", "12", ".", "?!", "é", "’", "\t"]
    texts = TEXTS + ["".join(rng.choices(parts, k=400)) for _ in range(40)]
    docs = spark.createDataFrame([(i, i % 3, t) for i, t in enumerate(texts)] * 2, "doc_id long, row int, text string")
    encoded = tokens.encode(Workspace(spark, "tokens"), docs, vocabulary, step=100, overlap=60)
    assert encoded.columns == ["doc_id", "row", "text", "ids"]
    whole = tokens._encoding(vocabulary.ranks.value, tokens.PATTERN)
    rows = encoded.withColumn("back", vocabulary.decoded("ids")).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == whole.encode_ordinary(text), text[:40]
        assert bytes(r.back.bytes) == text.encode()
        assert bytes(r.back.packed) == b"".join(i.to_bytes(4, "little") for i in r.ids)


def test_no_documents_no_ids(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.encode(Workspace(spark, "tokens"), docs, vocabulary).withColumn("b", vocabulary.decoded("ids")).count() == 0


# -- manifest ----------------------------------------------------------------
def tree_levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha256("".join(found[-1][i:i + 3]).encode()).hexdigest() for i in range(0, len(found[-1]), 3)])
    return found


def whole_root(trees):
    return tree_levels([tree_levels(trees[name])[-1][0] for name in sorted(trees)])[-1][0]


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_versions_equal_rebuilt_trees(spark, block_levels):
    """Changing any one leaf gives the root that a tree built anew has."""
    sizes = {"": 1, "=a": 28, "=b": 9, "=é": 4, "=z": 2}
    leaf = lambda tree, i: sha256(f"{tree} {i}".encode()).hexdigest()
    trees = {tree: [leaf(tree, i) for i in range(n)] for tree, n in sizes.items()}
    rows = [(tree, i, "kept", digest) for tree, leaves in trees.items() for i, digest in enumerate(leaves)]
    random.Random(1).shuffle(rows)
    built = _built(spark, rows, block_levels)
    assert built.root == whole_root(trees)
    new = F.sha2(F.lit("changed"), 256)
    found = built.rows.withColumns({"version": manifest.version_root(new, F.col("proof")),
                                    "same": manifest.version_root(F.col("digest"), F.col("proof")),
                                    "copied": manifest.copied_nodes(new, F.col("proof"))}).collect()
    assert len(found) == len(rows)
    for r in found:
        changed = trees | {r.tree: [*trees[r.tree][:r.nth], sha256(b"changed").hexdigest(), *trees[r.tree][r.nth + 1:]]}
        assert r.version == whole_root(changed) and r.same == built.root and r.note == "kept"
        assert r.copied[-1] == r.version and len(r.copied) == len(r.proof)
        assert r.subroot == tree_levels(trees[r.tree])[-1][0] and r.digest == trees[r.tree][r.nth]


def _built(spark, rows, block_levels):
    leaves = spark.createDataFrame(rows, "tree string, nth int, note string, digest string")
    return manifest.build(Workspace(spark, "manifest"), leaves, ["nth"], block_levels)


def test_manifest_of_few_and_repeated_rows(spark):
    none = _built(spark, [], 7)
    assert none.root is None and none.rows.count() == 0
    one = _built(spark, [("=a", 1, None, "x")], 7)
    assert one.root == "x" and one.rows.first().proof == []
    twice = _built(spark, [("=a", None, None, "x")] * 2, 7)
    assert twice.root == sha256(b"xx").hexdigest() and twice.rows.count() == 2


def test_fields_are_told_apart(spark):
    rows = spark.createDataFrame([("a", "b:1"), ("ab", ":1"), (None, "-"), ("-", None), ("", None), (None, "")], "x string, y string")
    digests = [r[0] for r in rows.select(manifest.field_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(digests)) == 6 and digests[0] == sha256(b"1:a3:b:1").hexdigest()


# -- conversations -----------------------------------------------------------
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def least_edits(initials, faults):
    """Cheapest edits, the first in the alphabet among them, by a search over all."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(initials) and last in ("", "a"):
            return cost, edits
        for role in "ua":
            if (last, role) in FOLLOWS:
                heapq.heappush(heap, (cost + 2, edits + "I", i, role))
        if i < len(initials):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if faults[i] not in "bd":
                extra = faults[i] == "t"
                if (last, initials[i]) in FOLLOWS:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, initials[i]))
                for role in "ua":
                    if (last, role) in FOLLOWS:
                        heapq.heappush(heap, (cost + extra + 2, edits + "R", i + 1, role))


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(5)
    for n in [0, 1, 1, 2, 2, 3, 4, *range(5, 60)] * 6:
        initials, faults = "".join(rng.choices("sua-", (1, 4, 4, 1), k=n)), "".join(rng.choices("bdt-", (1, 1, 2, 6), k=n))
        cost, edits = dialogue.cheapest_edits(initials, faults)
        assert (cost, "".join(e for e, _, _ in edits)) == least_edits(initials, faults), (initials, faults)


def test_repaired_conversations(spark):
    """Faults, edits and repaired turns of small conversations."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because of"),
            (3, None, None, None), (3, 5, "user", " \n"),
            (4, 1, "assistant", "Yes."), (4, 2, "tool", "42."), (4, 9, "assistant", "No.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("extra"))
    found = dialogue.repair(Workspace(spark, "dialogue"), turns)
    report = {r.conv_id: tuple(r)[1:] for r in found.report.collect()}
    assert report == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 4, "KDK"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                      4: (6, 0, 0, 0, 2, 4, "IKRK")}
    repaired = {}
    for r in found.turns.orderBy("conv_id", "nth").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {1: [r[2:] for r in rows[:3]], 2: [("user", "Why?"), ("assistant", "Because of")],
                        4: [("user", ""), ("assistant", "Yes."), ("user", "42."), ("assistant", "No.")]}


def test_long_conversation_and_none(spark):
    long = spark.range(5000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    found = dialogue.repair(Workspace(spark, "dialogue"), long)
    assert found.report.first().cost == 5000 and found.turns.count() == 5000
    assert dialogue.repair(Workspace(spark, "dialogue"), long.limit(0)).report.count() == 0
