"""Near duplicates, components and benchmark leaks against brute force on built texts."""

from __future__ import annotations

import numpy as np

from contrail.llm.decontamination import find_leaks, without_leaks
from contrail.llm.near_duplicates import duplicate_classes, signatures
from contrail.llm.shingles import shingle_bag, weighted_jaccard
from contrail.operators.components import connected_components


def _text(rng, n):
    return [f"w{i}" for i in rng.integers(0, 5000, n)]


def test_signatures_estimate_weighted_jaccard():
    base = _text(np.random.default_rng(1), 300) + ["z"] * 40
    other = base[:250] + ["z"] * 90
    a, b = shingle_bag(" ".join(base)), shingle_bag(" ".join(other))
    registers = np.hstack([signatures([(a[0] ^ np.uint64(k), a[1]), (b[0] ^ np.uint64(k), b[1])]) for k in range(8)])
    assert abs((registers[0] == registers[1]).mean() - weighted_jaccard(a, b)) < 0.06


def test_classes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(12):
        base = _text(rng, 120)
        for edits in (0, 0, 1, 2, 4, 8, 20):
            copy = list(base)
            for i in rng.integers(0, 120, edits):
                copy[i] = "edited"
            texts.append(" ".join(copy))
    texts += [None, "", " ", "one two", "One  two"]
    bags = [shingle_bag(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if weighted_jaccard(bags[i], bags[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (0, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
    assert got == dict(enumerate(root))


def test_close_pair_among_many_distant_copies(spark):
    rng = np.random.default_rng(8)
    base = _text(rng, 200)
    texts = [[f"own{i}-{k}" for k in range(6 if i < 2 else 50)] + base for i in range(1500)]
    a, b, c = (shingle_bag(" ".join(t)) for t in texts[:3])
    assert weighted_jaccard(a, b) >= 0.8 > weighted_jaccard(a, c)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
    assert got == {i: i for i in range(1500)} | {1: 0}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_leaks_with_replaced_words(spark):
    rng = np.random.default_rng(5)
    items = [_text(rng, 40), _text(rng, 15), ["short", "item"], ["".join(chr(0x4E00 + i) for i in rng.integers(0, 9000, 60))]]
    inside = _text(rng, 1500)
    inside[980:1020] = items[0]
    changed = _text(rng, 50) + [w if i % 9 else "replaced" for i, w in enumerate(items[0])]
    texts = [" ".join(inside), " ".join(changed), "Start: " + ", ".join(items[1]).upper(), " ".join(_text(rng, 400)),
             " ".join(items[0][:6]), "Short item!", None, "", "a short item", "前" + items[3][0][:30] + "后"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, overlap int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 0), (2, 1), (5, 2), (9, 3)}
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 7, 8]
    assert find_leaks(docs, benchmark.where("false")).count() == 0
