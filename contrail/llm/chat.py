"""Chat formatting by columnar byte assembly, with a loss mask.

A turn is written as ``<turn:ROLE>TEXT</turn>`` and a line feed. Where a text
itself holds ``<turn:`` or ``</turn>``, a backslash goes behind its ``<``, and
one more where backslashes already stand there, so taking one away again gives
the text back. Other texts are not touched.

The lengths of all pieces of a batch give their places in the output; headers
and texts are then copied into one buffer by index, without a Python string
per turn.
"""

from __future__ import annotations

import hashlib
import re
import urllib.parse
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.textwords import text_blocks

CLOSE = b"</turn>\n"
CONTROL = re.compile(rb"<\\*(?:turn:|/turn>)")
ESCAPED = re.compile(r"<\\(\\*(?:turn:|/turn>))")
TURN = re.compile(r"<turn:([^>]*)>(.*?)</turn>\n", re.DOTALL)
COPY_BYTES = 1 << 20
FORMAT_SCHEMA = "conv_id long, text string, loss array<struct<start:int,end:int>>"


def _header(role: str) -> bytes:
    return f"<turn:{urllib.parse.quote(role, safe='')}>".encode()


def assemble(conversations: np.ndarray, roles: list[str], texts, trained_role: str):
    """``(text, loss)`` Arrow arrays for whole conversations.

    ``conversations`` is the number of turns of each; ``roles`` and the Arrow
    column ``texts`` go over all their turns.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    _, data, offsets = next(text_blocks(texts, 1 << 62, len(texts)))
    found = np.array([(m.start() + 1, m.end()) for m in CONTROL.finditer(data)], np.int64).reshape(-1, 2)
    owner = np.searchsorted(offsets, found[:, 0] - 1, "right") - 1
    inside = found[:, 1] <= offsets[owner + 1]
    marks, owner = found[inside, 0], owner[inside]

    names, role_of = np.unique(np.array(roles, object), return_inverse=True)
    headers = [_header(name) for name in names]
    head = np.array([len(h) for h in headers], np.int64)[role_of]
    escapes = np.bincount(owner, minlength=len(roles))
    body = np.diff(offsets) + escapes
    ends = np.cumsum(head + body + len(CLOSE))
    text_at = ends - len(CLOSE) - body

    buffer = pa.allocate_buffer(int(ends[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for number, header in enumerate(headers):
        at = text_at[role_of == number] - len(header)
        out[at[:, None] + np.arange(len(header))] = np.frombuffer(header, np.uint8)
    out[(ends - len(CLOSE))[:, None] + np.arange(len(CLOSE))] = np.frombuffer(CLOSE, np.uint8)
    shift = text_at - offsets[:-1] - (np.cumsum(escapes) - escapes)
    for start in range(0, len(data), COPY_BYTES):
        stop = min(start + COPY_BYTES, len(data))
        parts = np.diff(np.clip(offsets, start, stop))
        to = np.arange(start, stop) + np.repeat(shift, parts)
        if len(marks):
            to += np.searchsorted(marks, np.arange(start, stop), "right")
        out[to] = data[start:stop]
    out[marks + shift[owner] + np.arange(len(marks))] = ord("\\")

    last = np.cumsum(conversations) - 1
    text = pa.StringArray.from_buffers(
        len(conversations), pa.py_buffer(np.r_[0, ends[last]].astype(np.int32).tobytes()), buffer)

    letters = pc.utf8_length(texts.fill_null("")).to_numpy(zero_copy_only=False) + escapes
    char_ends = np.cumsum(head + letters + len(CLOSE))
    conversation = np.repeat(np.arange(len(conversations)), conversations)
    began = np.r_[0, char_ends[last]][conversation]
    trained = np.flatnonzero(role_of == np.searchsorted(names, trained_role)) if trained_role in names else []
    to_end = (char_ends - len(CLOSE) - began)[trained].astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(to_end - letters[trained].astype(np.int32)), pa.array(to_end)],
                                       ["start", "end"])
    each = np.bincount(conversation[trained], minlength=len(conversations))
    return text, pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(each)].astype(np.int32)), spans)


def format_conversations(turns: DataFrame, trained_role: str = "assistant", id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, text, loss``: one formatted text per conversation, and what to train on.

    ``loss`` has the character ranges of the trained role's texts. Turns go by
    their number, null first; rows that repeat a number, by role and text. Null
    texts and roles count as empty. Turns without a conversation id form one
    conversation. A conversation is one value, so it ends in one task.
    """
    def form(batches: Iterable) -> Iterator:
        import pyarrow as pa

        def whole(table):
            table = table.combine_chunks()
            ids = table["conv_id"].combine_chunks()
            keys = np.stack([ids.fill_null(0).to_numpy(zero_copy_only=False),
                             ids.is_null().to_numpy(zero_copy_only=False)])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
            texts = table["text"].combine_chunks()
            formatted = assemble(np.diff(np.r_[starts, len(ids)]), table["role"].to_pylist(), texts, trained_role)
            return pa.RecordBatch.from_arrays([ids.take(pa.array(starts)), *formatted],
                                              names=["conv_id", "text", "loss"])

        held: list = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_pylist()
            if held and ids[-1] == held[-1].column(0)[-1].as_py():
                held.append(batch)
                continue
            # The last conversation may go on in the next batch.
            cut = next((i for i in range(len(ids) - 1, 0, -1) if ids[i - 1] != ids[-1]), 0)
            ready = held + ([batch.slice(0, cut)] if cut else [])
            if ready:
                yield whole(pa.Table.from_batches(ready))
            held = [batch.slice(cut)]
        if held:
            yield whole(pa.Table.from_batches(held))

    ordered = (turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                            F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(form, FORMAT_SCHEMA)


def plain(text: str) -> str:
    """A formatted text without the escapes."""
    return ESCAPED.sub(r"<\1", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn of a formatted conversation; ValueError if it is none."""
    turns, at = [], 0
    for match in TURN.finditer(text):
        if match.start() != at:
            break
        turns.append((urllib.parse.unquote(match[1]), plain(match[2])))
        at = match.end()
    if at != len(text):
        raise ValueError(f"no turn begins at character {at} of a formatted conversation")
    return turns


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their text and loss mask.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    the first digest is of role, line feed, text and line feed of each turn, the
    second of all text under the mask.
    """
    def read(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                turns = parse_turns(text)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                trained = "".join(plain(text[span["start"]:span["end"]]) for span in loss)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained),
                             hashlib.sha256(trained.encode()).hexdigest(), len(text)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "text", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
