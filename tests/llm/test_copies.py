"""Exact copies, near copies and repeated passages against brute force on small tables."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from contrail.llm import exact_dedup, graph, jaccard_join, repeated_text, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, `row` int"


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, edited copies, a shared passage, short, empty and null ones."""
    rng = random.Random(5)
    base = [words(rng, 120) for _ in range(12)]
    passage = words(rng, 60)
    rows = list(base) + [base[0], base[0], base[1].replace(" ", "  \n"), base[2].upper(), None, "", " \t", "one two", "One two",
                         "Ünï " * 40, "x" * 300, "ab" * 200, passage, words(rng, 30) + passage, passage + " " + words(rng, 200)]
    for k in range(40):
        parts = base[k % 3].split()
        for _ in range(k % 9):
            parts[rng.randrange(len(parts))] = "edit" + str(rng.randrange(1000))
        rows.append(" ".join(parts))
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "clash", 1) for i, t in texts], SCHEMA).repartition(5)


def test_exact_copies(docs, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    wanted = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
              for t, ids in groups.items() for i in ids}
    found = {r[0]: tuple(r)[1:5] for r in exact_dedup.mark_copies(docs).collect()}
    assert found == wanted
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in groups.values())


def test_exact_copies_with_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.mark_copies(rows).collect()
    assert sorted((r.text_sha256[:2], r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        ("3e", 0, 2, False), ("3e", 0, 2, True), ("ca", 3, 3, False), ("ca", 3, 3, False), ("ca", 3, 3, True)]


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        index.merge(digest, i, i, 1)
    assert index.buckets > 2 and all(index.get(d)[1] == i for i, d in enumerate(digests))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.get(d) is None for d in digests] == [i % 2 == 0 for i in range(3000)]


def test_stored_index_takes_deletions_and_insertions(spark):
    schema = "digest binary, keep_id long, keep_row long, copies long"
    row = lambda name, i: (hashlib.sha256(name.encode()).digest(), i, i, 1)
    index = exact_dedup.update_index(None, spark.createDataFrame([row("a", 5), row("b", 6), row("a", 2)], schema))
    changed = exact_dedup.update_index(index, spark.createDataFrame([row("a", 9), row("c", 7)], schema),
                                       spark.createDataFrame([row("a", 0)[:1]], "digest binary"))
    assert sorted((r.keep_id, r.copies) for r in changed.collect()) == [(6, 1), (7, 1), (9, 1)]


def brute_components(sets, linked):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and linked(sets[i], sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in sets}


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    components = brute_components(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 75 * len(a | b))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_near_copies(docs).collect()}
    assert found == {i: (len(s), components[i]) for i, s in sets.items()}
    kept = jaccard_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(components.values())


def test_index_marks_meet_for_similar_sets_of_frequent_tokens():
    rng = np.random.default_rng(3)
    for _ in range(200):
        size = int(rng.integers(20, 300))
        pool = rng.permutation(5000)[:2 * size].astype("<u8")
        missing = jaccard_join.most_missing(size) // 2
        first, second = pool[:size], np.r_[pool[missing:size], pool[size:size + missing]]
        common = len(np.intersect1d(first, second))
        assert 100 * common >= 75 * (2 * size - common)
        spread = np.full(size, 1000, "<i4")
        marks = [set(jaccard_join.index_marks(size, tokens, spread)) for tokens in (first, second)]
        assert marks[0] & marks[1]


def test_counting_groups_takes_little_more_memory_than_the_tokens():
    """Made-up sets, each half its own tokens and half common ones."""
    rng = np.random.default_rng(3)
    common, keys = rng.integers(0, 1 << 32, 20_000), np.arange(1_000)
    sets = [np.unique(np.r_[rng.integers(0, 1 << 32, 150), rng.choice(common, 150)]).astype(np.uint64) for _ in keys]
    # A slice keeps the upper 32 of a token's bits below its own number.
    dealt = slices.deal_slices(np.concatenate(sets) << np.uint64(15), np.array([len(s) for s in sets]), keys, 1)
    number, own, counts, tokens = next(dealt)
    batch = slices.rows_batch([(number, own, own, counts, tokens)],
                              "slice int, keys binary, groups binary, counts binary, tokens binary")
    tracemalloc.start()
    found = list(jaccard_join._find_crossing([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * batch.nbytes
    holders = Counter(t for s in sets for t in s.tolist())
    wanted = {k: {t: holders[t] for t in s.tolist() if holders[t] > 1} for k, s in enumerate(sets)}
    got = {k: dict(zip(np.frombuffer(t, "<u8").tolist(), np.frombuffer(n, "<i4").tolist(), strict=True))
           for b in found for k, t, n in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True)}
    assert got == wanted


def test_components_of_a_long_path(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(edges.repartition(40)).collect()}
    assert found == {i: 0 for i in range(n + 1)} | {1000: 1000, 1001: 1000}


def brute_repeated(texts):
    seen, wanted = set(), {}
    for i, text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            string = raw[k:k + 100]
            gone[k:k + 100] |= string in seen
            seen.add(string)
        edges = np.flatnonzero(np.diff(np.r_[0, gone.astype(int), 0]))
        wanted[i] = (len(raw), edges.reshape(-1, 2).tolist(),
                     hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest())
    return wanted


def found_repeated(docs):
    return {r.doc_id: (r.n_bytes, [list(s) for s in r.removed], r.kept_sha256)
            for r in repeated_text.find_repeated_text(docs).collect()}


def test_repeated_text(docs, texts):
    assert found_repeated(docs) == brute_repeated(texts)


def test_a_line_in_most_texts_is_not_sorted_by_one_task(spark, monkeypatch):
    rng = random.Random(9)
    line = words(rng, 45)
    # Invented texts: the line stands between words that differ, or after a beginning that some share.
    rows = [(i, f"{words(rng, 12)} {line} {words(rng, 12)}" if i % 5 else f"{'same start ' * (i % 7)}{line} {i}") for i in range(4000)]
    sort = repeated_text._sort_buckets

    def sort_few(batches):
        tokens = np.concatenate([batch["token"].to_numpy() for batch in batches])
        assert np.unique(tokens, return_counts=True)[1].max() <= 2000
        return sort(batches)

    monkeypatch.setattr(repeated_text, "_sort_buckets", sort_few)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert found_repeated(docs) == brute_repeated(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert not exact_dedup.mark_copies(empty).collect()
    assert not jaccard_join.join_near_copies(empty).collect()
    assert not repeated_text.find_repeated_text(empty).collect()
