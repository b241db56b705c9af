"""Chat formatting by columnar byte assembly.

Conversations become training text in a template that marks every turn, with
the parts that a model is trained on given as byte spans. Control strings that
occur inside a turn are escaped and can be restored exactly, so text from a
user can never pass for a turn marker.

Each Arrow batch of turns is assembled at once: segment lengths give offsets,
offsets give scatter positions, and headers and contents are copied into one
preallocated buffer that becomes the output column.

A conversation is written as one or more parts, in order. Parts end where a
task or batch ends, so memory stays bounded for a conversation of any length,
and a very long one is formatted by many tasks.

Defined cases: turns are ordered by turn number (NULL first), then role, then
text; repeated turns are kept; a NULL text or role is empty; a NULL
conversation id is a conversation of its own; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATTED = "conv_id long, part long, text string, n_turns long, loss array<struct<start: long, end: long>>"


#: Bytes that are copied with one set of indices.
SCATTER_BYTES = 4_000_000


@dataclass(frozen=True)
class Template:
    """Turn markers: start, role, line break, content, end. All controls start with < or [ and have neither inside or at their end."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def patterns(self) -> list[str]:
        """For each opening sign: the sign, any backslashes, and the rest of a control string."""
        signs = sorted({c[0] for c in self.controls})
        return [rf"({re.escape(s)})(\\*)({'|'.join(re.escape(c[1:]) for c in self.controls if c[0] == s)})" for s in signs]

    def escape(self, texts: pa.Array) -> pa.Array:
        """Put one more backslash behind the first sign of every control string."""
        for pattern in self.patterns():
            texts = pc.replace_substring_regex(texts, pattern=pattern, replacement=r"\1\\\2\3")
        return texts

    def restore(self, text: str) -> str:
        """Undo escape()."""
        for pattern in self.patterns():
            text = re.sub(pattern.replace(r"(\\*)", r"\\(\\*)"), r"\1\2\3", text)
        return text


def _scatter(out: np.ndarray, places: np.ndarray, source: np.ndarray, lengths: np.ndarray) -> None:
    """Copy segments that lie one after another in source to their places in out.

    The indices take several times the room of the bytes that they move, so
    they are made for a few million bytes at a time, also inside a long turn.
    """
    ends = np.cumsum(lengths)
    shift = places - (ends - lengths)
    for a in range(0, len(source), SCATTER_BYTES):
        b = min(a + SCATTER_BYTES, len(source))
        first, last = np.searchsorted(ends, a, "right"), np.searchsorted(ends, b, "left") + 1
        sizes = np.diff(np.clip(ends[first:last], a, b), prepend=a)
        out[np.arange(a, b) + np.repeat(shift[first:last], sizes)] = source[a:b]


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the length of each value."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)), np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array, groups: np.ndarray, template: Template):
    """Formatted text of each run of equal groups, with the first row of each run and the byte span of every content."""
    names = pc.replace_substring(pc.replace_substring(template.escape(roles), "\\", "\\\\"), "\n", "\\n")
    header = pc.binary_join_element_wise(template.start, names, "\n", "")
    content = template.escape(texts)
    footer = np.frombuffer(f"{template.end}\n".encode(), np.uint8)
    (head, head_size), (body, body_size) = _bytes(header), _bytes(content)
    total = head_size + body_size + len(footer)
    ends = np.cumsum(total)
    begins = ends - total
    out = np.empty(int(ends[-1]), np.uint8)
    _scatter(out, begins, head, head_size)
    _scatter(out, begins + head_size, body, body_size)
    _scatter(out, ends - len(footer), np.tile(footer, len(total)), np.full(len(total), len(footer)))
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    offsets = np.r_[begins[first], ends[-1]]
    text = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
    origin = np.repeat(begins[first], np.diff(np.r_[first, len(total)]))
    return text, first, begins + head_size - origin, begins + head_size + body_size - origin


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Formatted parts of all conversations: conv_id, part (ascending), text, n_turns, and the trained byte spans."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["conv_id"]
            keys = np.asarray(pc.dictionary_encode(ids, null_encoding="encode").indices)
            text, first, start, end = assemble(batch["role"], batch["text"], keys, template)
            trained = np.asarray(pc.equal(batch["role"], template.trained_role).to_numpy(zero_copy_only=False), bool)
            spans = pa.StructArray.from_arrays([pa.array(start[trained]), pa.array(end[trained])], ["start", "end"])
            bounds = np.r_[0, np.cumsum(trained)][np.r_[first, len(trained)]]
            yield pa.RecordBatch.from_pydict({
                "conv_id": ids.take(pa.array(first)),
                "part": part + np.arange(len(first)),
                "text": text.cast(pa.string()),
                "n_turns": np.diff(np.r_[first, len(trained)]),
                "loss": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
            })
            part += len(first)

    order = ["conv_id", "turn", "role", "text"]
    return (
        turns.selectExpr("bigint(conv_id) AS conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
        .repartitionByRange(*order[:3])
        .sortWithinPartitions(*order)
        .mapInArrow(parts, FORMATTED)
    )


def parse_turns(text: str, template: Template = Template()) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted part."""
    out = []
    for turn in text.split(f"{template.end}\n")[:-1]:
        role, content = turn[len(template.start) :].split("\n", 1)
        role = re.sub(r"\\(\\|n)", lambda m: "\n" if m[1] == "n" else "\\", role)
        out.append((template.restore(role), template.restore(content)))
    return out


def digest_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted parts back, one row per conversation, to prove that nothing was lost.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line
    break of each turn), loss_chars and loss_sha256 (of all trained text), and
    formatted_chars. Parts stream through in order; only hash states are kept.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [current, turns, whole.hexdigest(), loss_chars, loss.hexdigest(), chars]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        begun = False
        for batch in batches:
            for conv, text, spans in zip(batch["conv_id"].to_pylist(), batch["text"].to_pylist(), batch["loss"].to_pylist()):
                if not begun or conv != current:
                    if begun:
                        yield row()
                    begun, current, turns, loss_chars, chars = True, conv, 0, 0, 0
                    whole, loss = hashlib.sha256(), hashlib.sha256()
                for role, content in parse_turns(text, template):
                    whole.update(f"{role}\n{content}\n".encode())
                    turns += 1
                data = text.encode()
                for span in spans:
                    trained = template.restore(data[span["start"] : span["end"]].decode())
                    loss.update(trained.encode())
                    loss_chars += len(trained)
                chars += len(text)
        if begun:
            yield row()

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
