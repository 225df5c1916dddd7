"""The stages from raw documents to packed sequences, on made-up documents."""

import pytest

import corpus_pipeline

TOXIC = "you are a worthless vexgrum"


@pytest.fixture
def folder(spark, tmp_path):
    """Documents with toxic ones, exact and near copies, null and empty texts."""
    text = lambda k: " ".join(f"word{(k * 31 + j * (k + 3)) % 977}" for j in range(80))
    rows = [(k, f"{text(k)} {TOXIC}" if k % 4 == 0 else text(k), "ab"[k % 2]) for k in range(200)]
    rows += [(200, text(1).replace(" ", "  "), "a"), (201, text(3) + " more", None), (202, None, "a"), (203, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id < 200 and doc_id % 4 = 0) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, apply in corpus_pipeline.STAGES[:3]:
        after = apply(spark, docs, folder)
        assert after.columns == docs.columns
        docs = after.cache()
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {k for k in range(204) if k >= 200 or k % 4}
    assert kept[0] == clean
    assert kept[1] == clean - {200, 203}
    assert kept[2] == clean - {200, 201, 203}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= kept[2] and packed
    assert all(r.offset + r.length <= 4096 for r in packed)


def test_an_empty_table_gives_no_sequence(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
