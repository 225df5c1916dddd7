"""Shared lines and collocations against brute force on small made-up tables."""

import collections
import random
import re

import numpy as np
import pytest

from contrail.llm import collocations, line_dedup
from contrail.llm.perfect_hash import ABSENT, PerfectHash

WHITE = "\x20\t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    index = PerfectHash.build(keys)
    assert sorted(index.numbers(keys)) == list(range(5000))
    assert len(index.packed) < 5000
    assert (PerfectHash.build(keys[:0]).numbers(keys) == ABSENT).all()


@pytest.fixture(scope="module")
def documents():
    """Documents of few different lines, with null and repeated ids, null and empty texts."""
    rng = random.Random(4)
    lines = ["A line that is shared by many", "  a LINE that is shared by many\t\r", "Ünïcödé with exactly 20", "nineteen characters",
             "", "Short", "the common notice below each page", *(f"Line number {k} of the made-up text" for k in range(40))]
    rows = [(k, "\n".join(rng.choice(lines) for _ in range(rng.randrange(9)))) for k in range(80)]
    return rows + [(None, lines[0]), (None, lines[6] + "\n"), (80, None), (81, ""), (82, "\n\n"), (79, lines[0]), (79, lines[0]),
                   (83, "word " * 30_000 + "\n" + lines[6])]


def without_shared_lines(rows, shortest=20, least=3):
    holders = collections.defaultdict(list)
    key = lambda line: line.strip(WHITE).translate(LOWER)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    last = {k: max((i for i in ids if i is not None), default=None) for k, ids in holders.items()}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < shortest or len(holders[key(x)]) < least or last[key(x)] == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_shared_lines(spark, documents, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id int, text string, lost int, last string")
    found = line_dedup.drop_shared_lines(docs.repartition(7))
    assert sorted((tuple(r) for r in found.collect()), key=str) == without_shared_lines(documents)
    monkeypatch.setattr(line_dedup, "LINES_A_SHARD", 4)
    found = line_dedup.drop_shared_lines(docs.repartition(3), shortest=4, least=2)
    assert sorted((tuple(r) for r in found.collect()), key=str) == without_shared_lines(documents, 4, 2)
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def best_phrases(rows, least, most):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i:i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                 if a >= phrases.get(p[i:i + n], 1 << 60)}
        scored = []
        for p in phrases.keys() - inner:
            score, cut = min((1000 * phrases[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -phrases[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank + 1, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def test_collocations(spark):
    rng = random.Random(6)
    rows = [(" ".join(rng.choice(["New York", "the", "a", "cat", "Ünter", "of the", "x;y", "day.\n", "a  a a"]) for _ in range(60)),
             rng.choice(["en", "de", None])) for _ in range(60)]
    rows += [(None, "en"), ("", None), ("one", "xx"), ("very long text " * 20_000, "fr")]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(5)
    for least, most in ((20, 2000), (5, 30)):
        found = [tuple(r) for r in collocations.mine_collocations(docs, least, most).collect()]
        assert sorted(found) == best_phrases(rows, least, most)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    stream = np.r_[rng.integers(0, 5000, 40_000), np.repeat(np.arange(6000, 6040), 200)].astype(np.uint32)
    rng.shuffle(stream)
    summary = collocations.MisraGries(len(stream) // 200 + 1)
    for part in np.array_split(stream, 37):
        summary.merge(*np.unique(part, return_counts=True))
    keys, counts = np.unique(stream, return_counts=True)
    assert set(keys[counts >= 200].tolist()) <= set(summary.may_reach(200).tolist())
    assert len(summary.keys) <= summary.capacity
