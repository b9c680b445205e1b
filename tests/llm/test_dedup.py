"""Deduplication operators against brute force, on small made-up texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from closingbell.llm.components import connected_components
from closingbell.llm.jaccard_join import COUNTERS, bitmap, may_link, met_before, signatures, similar_documents
from closingbell.llm.substring_dedup import remove_repeated_words
from closingbell.llm.suffix_dedup import remove_repeated_bytes


def made_up_texts():
    """Random words, shared passages, edited and exact copies, odd texts."""
    rng = random.Random(5)
    words = lambda n: [rng.choice("the of a river stone Élan green 12 to go xyz quick lazy".split()) + str(rng.randint(0, 30)) for _ in range(n)]
    passage, base = words(90), words(300)
    texts = [" ".join(words(60) + passage + words(rng.randint(5, 90))) for _ in range(4)] + [" ".join(base)] * 2
    for edits in (2, 5, 9, 40):
        copy = list(base)
        for i in rng.sample(range(300), edits):
            copy[i] = "edited"
        texts.append("  ".join(copy).upper() if edits == 5 else "\n".join(copy))
    return texts + ["", None, "one two", "one two", "ab " * 400, "a" * 1200, " \t\n"]


def covered(tokens, length, repeated):
    gone = [False] * len(tokens)
    for j in range(len(tokens) - length + 1):
        if repeated(tokens[j : j + length]):
            gone[j : j + length] = [True] * length
    return gone


def test_words_of_earlier_documents_go(documents):
    texts = made_up_texts()
    tokens = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(tokens):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    got = {r.doc_id: r for r in remove_repeated_words(documents(*texts)).collect()}
    for i, w in enumerate(tokens):
        gone = covered(w, 50, lambda x: first[tuple(x)] < i)
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(gone))
        assert got[i].kept == " ".join(x for x, g in zip(w, gone) if not g)


def test_bytes_repeated_anywhere_go(documents):
    texts = made_up_texts()
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[j : j + 400] for d in data for j in range(len(d) - 399))
    got = {r.doc_id: r for r in remove_repeated_bytes(documents(*texts)).collect()}
    for i, d in enumerate(data):
        gone = covered(d, 400, lambda x: counts[x] > 1)
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert got[i].n_spans == sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))


def test_similar_sets_link(documents):
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = (t or "").replace("É", "é").lower().replace("é", "É").split() if t and t.isascii() else [x.translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split()]
        sets.append({tuple(w[j : j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(*texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(4000):
        levels = np.where(rng.random(COUNTERS // 64) < rng.choice([0, 0.1, 0.3]), 0, rng.integers(1, 9, COUNTERS // 64)).astype(np.uint8).repeat(64)
        pool = np.unique(rng.integers(0, 1 << 63, rng.integers(1, 400), dtype=np.uint64))
        rng.shuffle(pool)
        common = -(-3 * len(pool) // 4)  # the least that links
        cut = rng.integers(common, len(pool) + 1)
        x, y = np.sort(pool[:cut]), np.sort(np.concatenate([pool[:common], pool[cut:]]))
        first, second = (set(zip(*(v.tolist() for v in signatures(z, levels, 0.75)))) for z in (x, y))
        assert any((a, 2 if side == 2 else 1 - side) in second for a, side in first), (len(x), len(y))


def test_bitmaps_rule_out_no_link():
    rng = np.random.default_rng(4)
    sets = []
    for size in (1, 3, 4, 40, 1023, 1024, 1300, 9000):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        sets += [base[: size - size // 4], base, np.concatenate([base[size // 8 :], rng.integers(0, 1 << 63, size // 8, dtype=np.uint64)])]
    size = np.array([len(x) for x in sets])
    common = np.array([[len(np.intersect1d(x, y)) for y in sets] for x in sets])
    linked = common >= 0.75 * (size[:, None] + size - common)
    may = may_link([bitmap(x) for x in sets], size, np.arange(len(sets)), 0.75)
    assert not (linked & ~may).any() and may.sum() < 2 * linked.sum()


def test_pairs_meet_under_one_leader():
    rng = np.random.default_rng(5)
    whole = [np.unique(rng.integers(0, 12, rng.integers(1, 9))) for _ in range(40)]
    named = [x[:3] for x in whole]  # lists may be cut
    met = np.zeros((40, 40), int)
    for node in range(12):
        there = np.array([node in x for x in whole])
        met += (there[:, None] & there) & ~met_before(np.arange(40), [x[x < node] for x in named])
    for i, j in combinations(range(40), 2):
        shared = set(whole[i].tolist()) & set(whole[j].tolist())
        assert bool(met[i, j]) == bool(shared)
        if set(named[i].tolist()) & set(named[j].tolist()):
            assert met[i, j] == 1


def test_no_documents(documents):
    for operator in (remove_repeated_words, remove_repeated_bytes, similar_documents):
        assert operator(documents()).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}
