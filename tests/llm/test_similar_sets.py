"""Groups of similar sets against comparing all pairs, also in large families and small blocks."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import linking, near_copies, set_join
from reelstats.llm.near_copies import near_copy_groups, shingle_hashes
from reelstats.llm.set_join import similar_set_groups
from tests.llm.rows import edited, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def shingle_sets(rows, width=4):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    return sets


def components(sets, similarity):
    """The smallest id that each id is linked to, by comparing all pairs until nothing changes."""
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) > 0]
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def family(rng, base, size, changes):
    """Made-up copies of one text, each with some words changed."""
    return [edited(base, *rng.sample(range(len(base.split())), changes)) for _ in range(size)]


@pytest.fixture(scope="module")
def families():
    """Families above, around and just below the thresholds, and texts that share a long passage."""
    rng = random.Random(8)
    texts = []
    for n, (length, changes) in enumerate([(150, 1), (150, 2), (150, 4), (60, 1), (300, 5), (16, 1), (9, 0)]):
        texts += family(rng, sentence(500 + n, length), 30, changes)
    texts += [f"{sentence(700, 80)} {sentence(710 + i, 40)}" for i in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


def test_set_join_finds_every_link(spark, docs, rows, families):
    for df, known in ((docs, rows), (spark.createDataFrame(families, "doc_id bigint, text string").repartition(4), families)):
        sets = shingle_sets(known)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_set_groups(df).collect()}
        assert got == {i: (len(sets[i]), label) for i, label in components(sets, 85).items()}


@pytest.mark.parametrize("block", [2_000, 7])
def test_families_in_blocks_of_any_size(spark, families, monkeypatch, block):
    monkeypatch.setattr(linking, "BLOCK_SETS", block)
    df = spark.createDataFrame(families, "doc_id bigint, text string").repartition(4)
    sets = shingle_sets(families)
    assert {r.doc_id: r.component_id for r in similar_set_groups(df).collect()} == components(sets, 85)
    assert {r.doc_id: r.component_id for r in near_copy_groups(df, width=4).collect()} == components(sets, 80)


def test_similar_sets_share_a_posting():
    rng = np.random.default_rng(4)
    for size in [*range(1, 60), 100, 333, 1000, 5000, 20_000]:
        for _ in range(20):
            base = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
            gone = rng.integers(0, size // 6 + 1)
            new = rng.integers(0, size // 6 + 1)
            a, b = np.unique(base[:size]), np.unique(np.concatenate([base[gone:size], base[size : size + new]]))
            common = len(np.intersect1d(a, b))
            if 100 * common >= 85 * (len(a) + len(b) - common) and common < max(len(a), len(b)):
                assert len(np.intersect1d(set_join.postings(a), set_join.postings(b))), (size, gone, new)
                differing = np.bitwise_count((set_join.sketch(a) ^ set_join.sketch(b)).view(np.uint64)).sum()
                assert differing <= len(a) + len(b) - 2 * common


def test_links_stay_fewer_than_sets(spark):
    """In a family just below the threshold nothing leaves the tasks; above it, one link for each set that joins."""
    rng = random.Random(2)
    for changes, most in ((6, 0), (1, 299)):
        found = [shingle_hashes(t, 4).view(np.int64).tolist() for t in family(rng, sentence(900, 150), 300, changes)]
        cells = spark.createDataFrame([(0, 0, 0, i, i, s) for i, s in enumerate(found)], "group bigint, low bigint, high bigint, node bigint, component bigint, values array<bigint>")
        assert linking._links(cells, linking.whole_sets(80)).count() == most


def test_one_large_posting_is_dealt_over_cells(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_SETS", 10)
    members = spark.createDataFrame([(5, i) for i in range(95)], "group bigint, node bigint")
    features = members.select("node", F.lit(1).cast("bigint").alias("size"))
    joined = spark.createDataFrame([(i, 0) for i in range(80)], "node bigint, component bigint")
    cells = linking._apart(members, features, joined, F.lit(False)).collect()
    held = {}
    for c in cells:
        held.setdefault((c.low, c.high), set()).add(c.node)
    assert max(map(len, held.values())) < 60 and len(held) < 25
    together = {(a, b) for nodes in held.values() for a in nodes for b in nodes if a < b}
    assert {(a, b) for b in range(80, 95) for a in range(b)} <= together


def test_set_join_on_odd_rows(spark, odd_docs, no_docs):
    rows = similar_set_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.component_id is None for r in rows if r.doc_id is None)
    assert similar_set_groups(no_docs).count() == 0
    repeated = spark.createDataFrame([(3, sentence(77, 40))] * 200 + [(4, sentence(77, 40) + " more")], "doc_id bigint, text string")
    assert {r.component_id for r in similar_set_groups(repeated).collect()} == {3}
    assert near_copies.near_copy_groups(repeated).where("component_id = 3").count() == 201
