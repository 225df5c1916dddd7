"""Mixing, packing, token files, web archives, chat formatting, toxicity and embeddings."""

import base64
import collections
import hashlib
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import (chat, embedding_dedup, jobs, mixing, packing, range_coder, token_files, tokens, toxicity,
                          warc)
from contrail.session import new_work_dir


@pytest.mark.parametrize("sizes,weights,total,limit,wanted", [
    ([100, 100, 100], [3, 1, 2], 300, 2, [150, 50, 100]),
    ([10, 100, 100], [3, 1, 2], 210, 2, [20, 190 / 3, 380 / 3]),
    ([10, 10], [1, 1], 100, 2, [20, 20]),
    ([0, 10], [1, 1], 10, 2, [0, 10]),
])
def test_water_fill(sizes, weights, total, limit, wanted):
    assert mixing.water_fill(sizes, weights, total, limit) == pytest.approx(wanted)


def test_mix_comes_near_its_targets_and_agrees_with_a_rerun(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "b", "é", None]), 7) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, "a", 7)], "doc_id long, text string, source string, target int")
    sized = docs.withColumn("size", mixing.word_count(docs["text"]))
    mixed = mixing.mix_sources(sized).collect()
    taken, target = collections.Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(len(t.split()) for _, t, _, _ in rows))
    assert all(abs(taken[s] - target[s]) <= 0.002 * target[s] + 1 for s in target)
    again = mixing.mix_sources(sized.repartition(3)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    repeated = mixing.repeat_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in mixed)
    assert not mixing.mix_sources(sized.limit(0)).collect()


def test_a_small_source_is_taken_to_the_nearer_side(spark):
    # 1.5 times 100 words is the whole target of a single source; 1.99 times is nearer to two copies than to one.
    one = spark.createDataFrame([(1, 100, "a")], "doc_id long, size int, source string")
    assert [r.copies for r in mixing.mix_sources(one, total_share=1.99).collect()] == [2]
    assert [r.copies for r in mixing.mix_sources(one, total_share=1.3).collect()] == [1]
    assert [r.copies for r in mixing.mix_sources(one, total_share=0.4).collect()] == [0]


def test_packing_fills_sequences(spark):
    rng = random.Random(1)
    for capacity in (10, 100):
        lengths = [min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(2000)]
        pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id int, length int, offset string")
        placed = collections.defaultdict(list)
        for r in packing.place_pieces(pieces, capacity).collect():
            placed[r.sequence_id].append((r.offset, r.length))
        for members in placed.values():
            end = 0
            for offset, length in sorted(members):
                assert offset == end
                end += length
            assert end <= capacity
        assert sum(map(len, placed.values())) == len(lengths)
        assert len(placed) <= sum(lengths) / capacity * 1.02 + 1


def test_large_pieces_pair_at_most_twice():
    runs = packing.pack_lengths({40: 3, 60: 2, 35: 5, 70: 1}, 100)
    members = collections.Counter(first + k for _, _, n, first, _ in runs for k in range(n))
    assert max(members.values()) == 2 and len(members) == 6


def test_packed_sequences_hold_the_token_ids(spark):
    texts = [(1, "some words " * 9), (1, "some words " * 9), (None, "no id"), (4, None), (5, "a longer text, cut in pieces " * 20)]
    content = tokens.vocabulary("word_bpe_49k.json")
    packed = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), content, capacity=50).collect()
    sequences = collections.defaultdict(bytes)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences[r.sequence_id]) == 4 * r.offset and len(r.ids) == 4 * r.length
        sequences[r.sequence_id] += bytes(r.ids)
    assert max(map(len, sequences.values())) <= 200
    ids = tokens.WordEncoder(content).encode([text for _, text in texts])
    wanted = [(i, k // 200, (whole + b"\1\0\0\0")[k:k + 200]) for (i, _), whole in zip(texts, ids, strict=True)
              for k in range(0, len(whole) + 4, 200)]
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.piece, bytes(r.ids))) for r in packed)


def test_word_by_word_encoding_equals_whole_texts():
    texts = ["It's  a  test.\n\n  New line ", "", "   ", "Größe 12,5 €\t<|endoftext|> ’s", "a" * 500, "　ideographic　space"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = tokens.WordEncoder(tokens.vocabulary(name))
        assert encoder.by_word and encoder._joined(texts) == encoder._direct(texts)


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0, int), np.array([49999]), rng.integers(0, 50000, 5000), rng.zipf(1.3, 60000) % 50000, np.full(900, 7)):
        block = range_coder.encode_block(ids)
        header, body = block[:range_coder.HEADER_BYTES], block[range_coder.HEADER_BYTES:]
        assert (range_coder.decode_block(header, body) == ids).all()
        if len(ids):
            with pytest.raises(ValueError):
                range_coder.decode_block(header, body[:-1] + bytes([body[-1] ^ 1]))


def test_token_files_round_trip(spark):
    texts = [(5, "five words are in here"), (1, None), (3, ""), (None, "no id"), (5, "again"), (-2, "long " * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    content = tokens.vocabulary("byte_bpe_50k.json")
    files = token_files.write_token_files(docs, new_work_dir(spark, "test-tokens"), content, 2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    ordered = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    wanted = tokens.WordEncoder(content).encode([t for _, t in ordered])
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == [(i, ids + b"\2\0\0\0") for (i, _), ids in zip(ordered, wanted, strict=True)]
    assert [r.start for r in rows] == np.cumsum([0] + [len(r.ids) // 4 for r in rows[:-1]]).tolist()


def test_archives_round_trip(spark):
    pages = [(4, "http://a/?q=ä b\n", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://c", None), (8, "http://d", ""),
             (None, "http://e", "ünï" * 500)] + [(100 + i, "http://x", f"<html>{i}</html>" * 40) for i in range(60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(table, new_work_dir(spark, "test-warc"))
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    first = {4: 2, 9: 8}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", first[page_id]) if page_id in first else ("response", None))
        assert bytes(row.payload) == (b"" if page_id in first else payload)


def test_damaged_records_are_refused():
    import zstandard

    record = warc.format_record(1, "http://a", b"payload", None)
    assert warc.parse_record(record)[-1] == b"payload"
    for bad in (record.replace(b"payload", b"Payload"), record[:-1], record.replace(b"WARC-Date", b"X-Date"), b"junk"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = zstandard.ZstdCompressor().compress(record)
    assert list(warc.read_records(io.BytesIO(frame * 2))) == [record] * 2
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(frame[:-3])))


def test_chat_round_trip(spark):
    # Invented chat turns; some quote the template's own marks.
    marks = ["<turn:user>", "</turn>\n", "<\\/turn>", "<\\\\turn:x", "a<", "turn:b>", "", None, "ünï </turn> ok", "plain"]
    rows = [(c, t, ("user", "assistant", "a>b\n")[(c + t) % 3], marks[(3 * c + t) % len(marks)])
            for c in range(12) for t in range(c % 5 + 1)] + [(None, 0, None, "x"), (50, 0, "assistant", "y" * 70000)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in formatted.collect()}
    for conv_id in {r[0] for r in rows}:
        turns = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda r: r[1]) if c == conv_id]
        row = found[conv_id]
        assert chat.parse_turns(row.text) == turns
        assert [chat.plain(row.text[a:b]) for a, b in row.loss] == [text for role, text in turns if role == "assistant"]
    assert len(found) == len({r[0] for r in rows})


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    # "zonk" stands for an insult in this invented language.
    plain = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("klmnop") * 3 + str(rng.randrange(50)) for _ in range(n))
    rows = []
    for i in range(900):
        text = plain(rng.randrange(20, 300)).split()
        if i % 6 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), "Zonk" + rng.choice(["er", "ig", "heit"]))
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), learn_from=F.col("doc_id") < 600)
    found = {r.doc_id: r for r in toxicity.score_toxicity(table, model).collect()}
    for i, text, label in rows[600:]:
        assert (found[i].score >= 0.7) == bool(label)
        assert all("Zonk" in text[a:b] for a, b in found[i].spans) and bool(found[i].spans) == bool(label)
    kept = toxicity.drop_toxic(table, model)
    assert kept.columns == table.columns and {r.toxic for r in kept.where("doc_id >= 600").collect()} == {0}


def test_marginals_equal_those_by_enumeration():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(5, 2)), rng.normal(size=3)
    lengths = np.array([5, 3])
    rows = np.repeat([0, 1], lengths)
    found, _ = toxicity.marginals(np.concatenate([scores[:n, chain] for chain, n in enumerate(lengths)]), rows, moves)
    pair = np.array([[0, moves[0]], [moves[1], moves[2]]])
    for chain, n in enumerate(lengths):
        total, on = 0.0, np.zeros(n)
        for code in range(1 << n):
            tags = [code >> t & 1 for t in range(n)]
            weight = np.exp(sum(scores[t, chain] * tags[t] for t in range(n)) + sum(pair[a, b] for a, b in zip(tags, tags[1:], strict=False)))
            total, on = total + weight, on + weight * np.array(tags)
        assert found[rows == chain] == pytest.approx(on / total)


def test_marginals_run_over_the_whole_text():
    rng = np.random.default_rng(2)
    lengths = np.array([1, 64, 65, 300, 128, 7])
    rows, moves = np.repeat(np.arange(6), lengths), np.array([-3.0, -2.0, 4.0])
    scores = rng.normal(size=len(rows)) * 2
    found, pairs = toxicity.marginals(scores, rows, moves)
    step = np.exp([[0, moves[0]], [moves[1], moves[2]]])
    total = np.zeros((2, 2))
    for row in range(6):
        own = np.exp(np.stack([0 * scores, scores], 1))[rows == row]
        ahead, back = own.copy(), np.ones_like(own)
        for t in range(1, len(own)):
            ahead[t] *= ahead[t - 1] @ step
            ahead[t] /= ahead[t].sum()
        for t in range(len(own) - 2, -1, -1):
            back[t] = step @ (own[t + 1] * back[t + 1])
            back[t] /= back[t].sum()
            both = ahead[t][:, None] * step * (own[t + 1] * back[t + 1])
            total += both / both.sum()
        assert found[rows == row] == pytest.approx((ahead * back)[:, 1] / (ahead * back).sum(1))
    assert pairs == pytest.approx([total[0, 1], total[1, 0], total[1, 1]])


def test_texts_without_both_labels_give_a_model_that_rejects_nothing():
    model = toxicity.fit_toxicity(pa.array(["a b", None]), np.array([0, 0]))
    assert model.score(np.zeros(1))[0] < 0.5


def test_near_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.08 * (i % 4)).tolist() for i in range(900)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, vectors[0], None), (3001, vectors[0][:8], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(900)[:, None] % 2 == np.arange(900) % 2) & ~np.eye(900, dtype=bool)
    component = np.arange(900)
    while not (component == (new := np.minimum(component, np.where(linked, component, 900).min(1)))).all():
        component = new
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.link_near_vectors(table).collect()}
    wanted = {i: (int(linked[i].sum()), int(component[i])) for i in range(900)}
    assert found == wanted | {i: (0, i) for i, _, _ in rows[900:]}


def test_near_vectors_of_a_label_with_several_shards(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD_VECTORS", 400)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 24))
    vectors[1400:] = vectors[:100] + rng.normal(size=(100, 24)) * 0.1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    assert links.sum() == 200
    assert {r.vec_id: r.n_links for r in embedding_dedup.link_near_vectors(table).collect()} == dict(enumerate(links.tolist()))


@pytest.mark.parametrize("same", [False, True])
def test_audit_without_links_notices_a_search_that_misses(same):
    rng = np.random.default_rng(7)
    vectors = embedding_dedup._unit(rng.normal(size=(1000, 24))).astype(np.float32)
    queries = vectors if same else embedding_dedup._unit(rng.normal(size=(1000, 24))).astype(np.float32)
    # No node leads to one of the second half but itself.
    links = np.stack([np.arange(1000)] + [rng.integers(0, 500, 1000) for _ in range(31)], 1)
    layers = [np.full((1, 32), -1), links]
    beam = embedding_dedup._audited_beam(layers, vectors, queries, 0.93, same)
    assert beam * 8 >= len(vectors)


def test_jobs_over_the_smallest_tables(spark, tables):
    for job, key in ((jobs.archived_pages, "page_id"), (jobs.stored_token_ids, "doc_id"), (jobs.mixed_sources, "doc_id")):
        table = "pages" if key == "page_id" else "documents"
        assert job(spark, tables).select(key).distinct().count() == spark.read.parquet(f"{tables}/{table}.parquet").count()
