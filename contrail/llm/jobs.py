"""Ready-made jobs: one function per job, each ``(spark, tables_dir) -> DataFrame``.

They read ``documents``, ``labels``, ``pages``, ``conversations`` and
``embeddings`` from the folder and return one row per document, page,
conversation, vector or token piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (chat, collocations, embedding_dedup, exact_dedup, jaccard_join, line_dedup, mixing, packing,
                          token_files, toxicity, warc)
from contrail.llm.repeated_text import find_repeated_text
from contrail.llm.tokens import vocabulary
from contrail.llm.work import stage
from contrail.session import new_work_dir
from contrail.sources.tables import read_table

DOCUMENT_END = 2
TOXIC_FROM = 0.7


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list what the archives hold."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and list the documents read back from them."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "tokens"),
                                          vocabulary("byte_bpe_50k.json"), DOCUMENT_END)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and list what the formatted texts say."""
    return chat.conversation_digests(stage(chat.format_conversations(turns), "conversations"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out third of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"), learn_from=fold != 1)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(stage(sized, "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents")).drop("row")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return jaccard_join.join_near_copies(read_table(spark, tables_dir, "documents"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with nearly the same direction, within each label."""
    return embedding_dedup.link_near_vectors(read_table(spark, tables_dir, "embeddings"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that occurred before."""
    found = find_repeated_text(read_table(spark, tables_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        "kept_sha256")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))


def without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    return line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
