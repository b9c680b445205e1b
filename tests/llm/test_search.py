"""Ranked search, spelling variants and near duplicates against brute force,
on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closingbell.llm.blocks import common_shingles, whole_groups
from closingbell.llm.chosen_paths import near_duplicates, trees_for
from closingbell.llm.ranked_search import benchmark_neighbours, build_index, search
from closingbell.llm.spelling_variants import spelling_variants, word_counts
from closingbell.llm.store import saved

RNG = random.Random(8)
VOCABULARY = ["Élan", "straße", "stone", "river", "x9", "100", "Zebra"] + ["w" + str(i) for i in range(60)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, [1 / (i + 1) for i in range(len(VOCABULARY))], k=n))


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def ranking(texts, query, k):
    docs = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))) for i, t in texts}
    n, total = sum(bool(d) for d in docs.values()), sum(sum(d.values()) for d in docs.values())
    scores = Counter()
    for term in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(query))):
        df = sum(term in d for d in docs.values())
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        for i, d in docs.items():
            if d[term]:
                m = 50 + 50 * sum(d.values()) * n // total
                scores[i] += weight * (1_000_000_000 * d[term] // (1000 * d[term] + 20 * m))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]


def test_search_ranks_as_scoring_every_document_does(spark, documents):
    texts = list(enumerate([prose(RNG.randint(1, 80)) for _ in range(300)] + ["", None, "!? ...", "river " * 20_000] + [prose(9)] * 3))
    items = [(0, prose(12)), (1, "ZEBRA, zebra-stone!"), (2, "unknown"), (3, None), (4, ""), (None, "river"), (5, texts[7][1])]
    found = search(saved(build_index(documents(*texts).repartition(3)), "test"), spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.item_id, r.rank)):
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
    want = {i: ranking(texts, q, 10) for i, q in items if i is not None}
    assert got == {i: x for i, x in want.items() if x}
    assert len(got[0]) == 10 and 2 not in got


def test_search_without_documents_or_items_finds_nothing(spark, documents):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search(saved(build_index(documents().limit(0)), "test"), items).count() == 0
    assert search(saved(build_index(documents("river")), "test"), items.limit(0)).count() == 0


def test_stored_segments_are_read_one_by_one(spark, documents, scratch, monkeypatch):
    documents(*[prose(20) for _ in range(40)]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "river")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stored = []

    def one_file(df, job, **options):
        stored.append(saved(df.coalesce(1), job, **options))
        return stored[-1]

    monkeypatch.setattr("closingbell.llm.ranked_search.saved", one_file)
    benchmark_neighbours(spark, scratch)
    (path,) = stored[0].inputFiles()
    file = pq.ParquetFile(path.removeprefix("file://"))
    assert file.num_row_groups == file.metadata.num_rows > 1


def test_words_are_runs_of_latin_letters(documents):
    counted = word_counts(documents("Éclairs éclairs ÉCLAIRS", "straßen2straßen", None, "", "short"))
    # Only A-Z become lower case: É stays.
    assert {r.word: r.n for r in counted.collect()} == {"Éclairs": 2, "éclairs": 1, "straßen": 2}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_are_all_words_one_edit_away(spark):
    words = {"".join(RNG.choices("abé", k=RNG.randint(2, 9))): RNG.choice([1, 2, 30, 400, 400, 5000]) for _ in range(500)}
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    form = {}
    for word, n in words.items():
        near = [x for x in words if one_edit(word, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= 10 * n else None
        assert (got[word].n_near, got[word].form, got[word].form_n) == (len(near), form[word], words.get(form[word]))
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert got[word].root == root


def test_no_words_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def components(texts, linked):
    root = {i: i for i, _ in texts}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def edited(words, n):
    out = list(words)
    for i in RNG.sample(range(len(out)), n):
        out[i] = f"edit{RNG.randint(0, 10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("block", [4000, 7])
def test_near_duplicates_are_those_of_comparing_all_pairs(documents, monkeypatch, block):
    # Small blocks make nodes branch and be compared in parts.
    monkeypatch.setattr("closingbell.llm.blocks.BLOCK", block)
    passage = [f"license{i}" for i in range(40)]
    texts = [" ".join([f"a{RNG.randint(0, 10**6)}" for _ in range(30)] + passage) for _ in range(40)]
    base = [f"b{i}" for i in range(200)]
    texts += [edited(base, n) for n in (0, 1, 3, 4, 5, 6, 8, 9, 10, 11, 12, 20)] + [" ".join(base).upper()] * 3
    texts += ["", None, " \n", "one two", "one two", "One  TWO", "one two three", "x " * 50_000]
    texts = list(enumerate(texts))
    sets = {i: shingles(t) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(texts, linked)
    got = near_duplicates(documents(*texts).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_no_documents_have_no_duplicates(documents):
    assert near_duplicates(documents().limit(0)).count() == 0


def test_trees_reach_the_recall():
    assert trees_for(0.9, 0.8) < trees_for(0.9999, 0.8) <= 5


def test_groups_stay_whole_across_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    for cuts in ([3, 5], [2, 7], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10], [7, 7], []):
        parts = np.split(np.array(keys), cuts)
        tables = list(whole_groups((pa.record_batch({"k": x}) for x in parts), "k"))
        groups = [t.column("k").to_pylist()[a:b] for t, bounds in tables for a, b in zip(bounds[:-1], bounds[1:])]
        assert groups == [[1, 1], [2] * 5, [3], [4, 4], [5]]


def test_common_shingles_are_counted():
    sets = [np.array(x, np.uint64) for x in ([1, 2, 3], [2, 3, 4], [9], [])]
    common = common_shingles(np.array([0, 2]), sets)
    assert common[0, 1:].tolist() == [2, 0, 0] and common[1, [0, 1, 3]].tolist() == [0, 0, 0]
