"""Web archives (WARC 1.1) compressed with Zstandard and a dictionary.

An archive begins with a skippable frame that holds the dictionary. Each record
after it is one Zstandard frame, so a reader can start at any record. A page
whose payload another page already has is written as a ``revisit``: HTTP
headers only, with the digest and length of the full payload and the id of the
record that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import create_folder, free_name, open_filesystem, stage

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32_768
# Pages of one archive that its dictionary is trained on, and bytes taken of each.
SAMPLE_PAGES, SAMPLE_BYTES = 300, 16_384
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
CAPTURED = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "<urn:uuid:00000000-0000-8000-"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def record_id(page_id: int | None) -> str:
    """A record id that carries the page id; random where the page has none."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    digits = f"{page_id & (1 << 64) - 1:016x}"
    return f"{ID_PREFIX}{digits[:4]}-{digits[4:]}>"


def page_of(identifier: str | None) -> int | None:
    if not identifier or not identifier.startswith(ID_PREFIX):
        return None
    value = int(identifier[len(ID_PREFIX):-1].replace("-", ""), 16)
    return value - (1 << 64) if value >> 63 else value


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of ``refers_to`` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id), "WARC-Date": CAPTURED,
        "WARC-Target-URI": None if url is None else urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    fields = {}
    for line in head.decode("utf-8", "strict").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"damaged header line {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD_SCHEMA``; ValueError if headers, lengths or digest are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not re.match(rb"WARC/1\.[01]\r\n", head):
        raise ValueError("a frame does not begin with a WARC header")
    fields = _fields(head)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"header fields missing: {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length {length} does not fit a block of {len(rest) - 4} bytes")
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    if not found or not http.startswith(b"HTTP/"):
        raise ValueError("a record's block is no HTTP response")
    size = int(_fields(http).get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response":
        if size != len(payload):
            raise ValueError(f"a payload of {len(payload)} bytes should have {size}")
        if digest and digest != sha1_base32(payload):
            raise ValueError("a payload does not match its digest")
    return (page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
            page_of(fields.get("warc-refers-to")), size, digest or sha1_base32(payload), payload)


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, object | None]:
    """The leading frame and the dictionary trained on ``samples``; nothing if they are too few."""
    import zstandard

    samples = [s[:SAMPLE_BYTES] for s in samples[:SAMPLE_PAGES] if s]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        trained = zstandard.train_dictionary(size, samples, level=3) if len(samples) > 7 and size > 1024 else None
    except zstandard.ZstdError:
        trained = None
    if trained is None:
        return b"", None
    return struct.pack("<II", DICTIONARY_FRAME, len(trained.as_bytes())) + trained.as_bytes(), trained


def read_records(stream) -> Iterator[bytes]:
    """The records of an archive, one Zstandard frame each.

    The dictionary, if any, may itself be compressed. A frame that ends early
    raises ValueError.
    """
    import zstandard

    data, dictionary = stream.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        raw = stream.read(size)
        if len(raw) != size:
            raise ValueError("an archive ends inside its dictionary")
        if raw.startswith(ZSTD_FRAME):
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, data = zstandard.ZstdCompressionDict(raw), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(data))
                data = frame.unused_data
                if frame.eof:
                    break
                if not (data := stream.read(READ_BYTES)):
                    raise ValueError("an archive ends inside a record")
        except zstandard.ZstdError as error:
            raise ValueError(f"damaged Zstandard frame: {error}") from error
        yield b"".join(parts)


def find_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """``pages`` with ``refers_to``: of equal payloads, the smallest page id; null for that page itself."""
    digest, first = free_name(pages.columns, "digest"), free_name(pages.columns, "first_page")
    keyed = pages.withColumn(digest, F.sha1(payload_col))
    # Payload groups of one page, most of them, leave before the join.
    shared = (keyed.where(F.octet_length(payload_col) >= least_bytes)
              .groupBy(digest).agg(F.min(id_col).alias(first), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    joined = keyed.join(shared, digest, "left")
    return joined.withColumn("refers_to", F.when(~F.col(id_col).eqNullSafe(F.col(first)), F.col(first))
                             ).drop(digest, first)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page; returns the stored list of archives (``path, records``).

    The payload is the page's html in UTF-8, empty for null. Of pages with
    equal payloads of at least ``least_revisit_bytes`` the one with the
    smallest id is a response and the others revisit it. Rows that repeat that
    smallest id are responses too. A page without an id revisits if any equal
    page has one. A task that runs twice writes two archives; the list names
    one of them. An empty table writes no archive.
    """
    def write(batches: Iterable) -> Iterator:
        import pyarrow as pa
        import zstandard

        path, stream, records = None, None, 0
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for row in zip(*columns, strict=True):
                if stream is None:
                    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"
                    filesystem, inner = open_filesystem(path)
                    stream, records = filesystem.open_output_stream(inner), 0
                    frame, dictionary = dictionary_frame(columns[2])
                    stream.write(frame)
                    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
                stream.write(compressor.compress(format_record(*row)))
                records += 1
                if stream.tell() > ARCHIVE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    create_folder(folder)
    named = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8").alias("payload"))
    linked = find_revisits(named, "page_id", "payload", least_revisit_bytes)
    return stage(linked.select("page_id", "url", "payload", "refers_to")
                 .mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``path``: see ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits, whose ``payload`` is empty. Only archives of HTTP responses and
    revisits are understood; a damaged one fails with its path.
    """
    def read(batches: Iterable) -> Iterator:
        import pyarrow as pa

        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                filesystem, inner = open_filesystem(path)
                rows, size = [], 0
                with filesystem.open_input_stream(inner) as stream:
                    try:
                        for record in read_records(stream):
                            rows.append(parse_record(record))
                            size += len(record)
                            if size > 16_000_000:
                                yield batch_of(rows)
                                rows, size = [], 0
                    except ValueError as error:
                        raise ValueError(f"{path}: {error}") from error
                if rows:
                    yield batch_of(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORD_SCHEMA)
