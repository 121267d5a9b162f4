"""Conversations as training text with a loss mask, assembled as columns of bytes.

A turn is written ``<s>role``, a line break, the text and ``</s>``.  A control
string inside a text gets a backslash after its first character, one more than
it had, so that the text can be read back exactly.  Segment lengths give the
place of every header, text and end mark in one preallocated buffer, to which
numpy copies them; no string is built turn by turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.textbatch import by_group, gathered

CONTROL = r"/?(?:s>|INST\])"
#: Roles whose texts the loss is taken over.
LEARNT = "assistant"


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*{CONTROL})", r"\1\\\2")


def unescaped(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*{CONTROL})", r"\1\2", text)


def _header(role: str) -> bytes:
    plain = role.replace("\\", "\\\\").replace("\n", "\\n")
    return b"<s>" + escaped(pa.array([plain]))[0].as_py().encode() + b"\n"


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(header))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def _formatted(rows: pa.Table) -> pa.RecordBatch:
    conv, role, text = (rows[c].combine_chunks() for c in ("conv_id", "role", "text"))
    if not len(conv):
        return pa.record_batch([conv, *[pa.array([], t) for t in KINDS]], NAMES)
    roles = pc.fill_null(role, "").dictionary_encode()
    heads = [_header(x) for x in roles.dictionary.to_pylist()]
    kind = roles.indices.to_numpy()
    head_size = np.array([len(x) for x in heads])
    head_start = np.cumsum(head_size) - head_size
    data, bounds = _bytes(escaped(pc.fill_null(text, "")))
    sources = [
        (np.frombuffer(b"".join(heads), np.uint8), head_start[kind], head_size[kind]),
        (data, bounds[:-1], np.diff(bounds)),
        (np.frombuffer(b"</s>", np.uint8), np.zeros(len(kind), np.int64), np.full(len(kind), 4)),
    ]
    size = np.stack([s for _, _, s in sources], axis=1)
    end = np.cumsum(size).reshape(size.shape)
    out = np.empty(end[-1, -1], np.uint8)
    for k, (source, start, length) in enumerate(sources):
        segment, offsets = gathered(source, start, length)
        out[np.arange(len(segment)) + np.repeat(end[:, k] - length - offsets[:-1], length)] = segment
    marks = conv.dictionary_encode(null_encoding="encode").indices.to_numpy()
    first = np.flatnonzero(np.concatenate(([True], marks[1:] != marks[:-1])))
    turns = np.diff(np.append(first, len(marks)))
    begin = (end[:, 0] - size[:, 0])[first]
    buffers = [None, pa.py_buffer(np.append(begin, len(out)).astype(np.int64)), pa.py_buffer(out)]
    texts = pa.Array.from_buffers(pa.large_string(), len(first), buffers).cast(pa.string())
    learnt = np.array([x == LEARNT for x in roles.dictionary.to_pylist()])[kind]
    lists = np.append(np.cumsum(learnt)[first] - learnt[first], learnt.sum()).astype(np.int32)
    start = (end[:, 0] - np.repeat(begin, turns))[learnt]
    spans = [pa.ListArray.from_arrays(pa.array(lists), pa.array(x)) for x in (start, size[:, 1][learnt])]
    return pa.record_batch([conv.take(pa.array(first)), pa.array(turns), texts, *spans], NAMES)


NAMES = ["conv_id", "n_turns", "formatted", "loss_start", "loss_bytes"]
KINDS = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its turns as training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out.  Columns: ``n_turns``, ``formatted``, and where in its bytes
    the loss is taken, as lists ``loss_start`` and ``loss_bytes``.  Turns with
    the same number are ordered by role and text, repeated rows are turns of
    their own, and null roles and texts count as empty.  Turns without a
    ``conv_id`` make one conversation.
    """
    rows = turns.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(
            by_group(_formatted),
            f"conv_id {kind}, n_turns long, formatted string, loss_start array<long>, loss_bytes array<long>",
        )
    )


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Read role and text of each turn back from training text."""
    return [(_role(role), unescaped(text)) for role, text in re.findall(r"<s>([^\n]*)\n(.*?)</s>", formatted, re.DOTALL)]


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learnt text of formatted conversations, read from their text and mask alone."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt = [], []
            for text, starts, sizes in zip(*(batch[c].to_pylist() for c in ("formatted", "loss_start", "loss_bytes"))):
                raw = text.encode()
                turns.append([{"role": role, "text": words} for role, words in turns_of(text)])
                learnt.append("".join(unescaped(raw[a : a + n].decode()) for a, n in zip(starts, sizes)))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            columns = [batch["conv_id"], pa.array(turns, kind), pa.array(learnt, pa.string()), batch["formatted"]]
            yield pa.record_batch(columns, ["conv_id", "turns", "learnt", "formatted"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        task, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learnt string, formatted string"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what came back: turns, learnt text and size."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
