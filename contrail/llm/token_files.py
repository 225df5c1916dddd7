"""Token-id files: whole corpora as compressed, checksummed blocks of ids.

A file is ``MAGIC``, blocks of the range coder (the ids of its documents one
after the other), an index of its documents, and a fixed-size tail that finds
the index. Files are numbered in document order.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm import range_coder
from contrail.llm.tokens import word_encoder
from contrail.llm.work import create_folder, open_filesystem, stage

MAGIC = b"TOKENID1"
TAIL, TAIL_BYTES = "<QIII8s", 28
MANIFEST_SCHEMA = "position int, path string, documents long, ids long"


class TokenFileWriter:
    """Writes documents' ids to an open binary stream."""

    def __init__(self, stream):
        self.stream, self.at = stream, 0
        self.waiting, self.waiting_bytes = [], 0
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.at += len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """``ids``: little-endian unsigned 32-bit numbers."""
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= 4 * range_coder.BLOCK_IDS:
            self._flush(everything=False)

    def _flush(self, everything: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        size = range_coder.BLOCK_IDS
        whole = len(ids) if everything else len(ids) // size * size
        for at in range(0, whole, size):
            self._write(range_coder.encode_block(ids[at:min(at + size, whole)]))
        self.waiting = [ids[whole:].tobytes()]
        self.waiting_bytes = len(self.waiting[0])

    def close(self) -> None:
        self._flush(everything=True)
        index = zlib.compress(b"".join([
            np.array([x is None for x in self.doc_ids], np.uint8).tobytes(),
            np.array([x or 0 for x in self.doc_ids], "<i8").tobytes(), np.array(self.lengths, "<i8").tobytes()]))
        start = self.at
        self._write(index)
        self._write(struct.pack(TAIL, start, len(index), zlib.crc32(index), len(self.lengths), MAGIC))


def read_token_file(stream) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, start, ids)`` of each document in a seekable stream; ValueError if damaged.

    Holds one block, and the document being put together, in memory.
    """
    stream.seek(0, io.SEEK_END)
    end = stream.tell()
    if end < len(MAGIC) + TAIL_BYTES:
        raise ValueError("not a token-id file")
    stream.seek(end - TAIL_BYTES)
    index_at, index_size, index_crc, documents, magic = struct.unpack(TAIL, stream.read(TAIL_BYTES))
    stream.seek(0)
    if magic != MAGIC or stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token-id file")
    stream.seek(index_at)
    index = stream.read(index_size)
    if zlib.crc32(index) != index_crc:
        raise ValueError("damaged index of a token-id file")
    index = zlib.decompress(index)
    absent = np.frombuffer(index, np.uint8, documents)
    doc_ids = np.frombuffer(index, "<i8", documents, offset=documents)
    lengths = np.frombuffer(index, "<i8", documents, offset=9 * documents)
    stream.seek(len(MAGIC))
    at, start, ready = len(MAGIC), 0, b""
    for missing, doc_id, length in zip(absent.tolist(), doc_ids.tolist(), lengths.tolist(), strict=True):
        parts, wanted = [], 4 * length
        while wanted > len(ready):
            if at >= index_at:
                raise ValueError("a token-id file ends before its last document")
            parts.append(ready)
            wanted -= len(ready)
            header = stream.read(range_coder.HEADER_BYTES)
            body = stream.read(struct.unpack(range_coder.HEADER, header)[3])
            at += len(header) + len(body)
            ready = range_coder.decode_block(header, body).tobytes()
        parts.append(ready[:wanted])
        ready = ready[wanted:]
        yield None if missing else doc_id, start, b"".join(parts)
        start += length


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts into files in ``folder``, in ascending id order.

    Returns the stored list of files: ``position, path, documents, ids``. A
    null text counts as empty; every document ends with ``end_id``. Null ids
    come first; rows that repeat an id follow each other by text. A task that
    runs twice writes two files, of which the list names one. An empty table
    writes no file.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterable) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        writer = encoder = None
        position = TaskContext.get().partitionId()
        path = f"{folder}/ids-{position:06d}-{uuid.uuid4().hex[:8]}.tok"
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                filesystem, inner = open_filesystem(path)
                writer, encoder = TokenFileWriter(filesystem.open_output_stream(inner)), word_encoder(tokenizer)
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()),
                                       strict=True):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            writer.stream.close()
            yield pa.RecordBatch.from_pydict({
                "position": pa.array([position], pa.int32()), "path": [path],
                "documents": [len(writer.lengths)], "ids": [sum(writer.lengths)]})

    create_folder(folder)
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stage(ordered.mapInArrow(write, MANIFEST_SCHEMA), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the listed files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def read(batches: Iterable) -> Iterator:
        import pyarrow as pa

        def batch_of(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in
                 zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "start", "ids"])

        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                filesystem, inner = open_filesystem(path)
                with filesystem.open_input_file(inner) as stream:
                    rows, size = [], 0
                    for doc_id, start, ids in read_token_file(stream):
                        rows.append((doc_id, base + start, ids))
                        size += len(ids)
                        if size > 16_000_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    return (placed.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, ids binary"))
