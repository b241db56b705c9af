"""Token-id files of independent zstandard frames with a trailing seek table.

One document is one frame: its ids as little-endian unsigned 32-bit integers,
compressed alone, so a reader decompresses only the documents it wants. After
the frames come two skippable frames, which any zstandard tool ignores: the
document ids, and the seek table with the compressed size, the plain size and a
checksum of every frame. A fixed footer ends the file, so one read of the tail
finds everything else.

    frame 0 | frame 1 | ... | skippable: doc_id int64 each
    | skippable: (compressed size uint32, plain size uint32, xxh64 low 32 bits) each,
      frame count uint32, flags uint8 (bit 7: checksums), magic 0x8F92EAB1

Documents lie in ascending id order, through each file and from file to file.
Each task streams to a file of its own with a fresh name; a file counts only
once its row is in the manifest, so a task that runs again leaves no doubt.

Defined cases: a NULL text has no ids but the end id; equal doc_ids lie next to
each other, ordered by their frames' bytes; documents with a NULL doc_id come
first, under the smallest 64-bit integer, and are read back as NULL; an empty
table gives no files.
"""

from __future__ import annotations

import json
import string
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
NO_ID = -(2**63)
LONGEST_CACHED = 40
MARKS = string.punctuation.replace("'", "")  # an apostrophe may belong to the letters after it
CACHED_WORDS = 1_500_000
SLICE_CHARS = 2_000_000
LINE = 500  # words


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, {}, ends


def _parts(word: str) -> tuple[str, str]:
    """A word without the marks at its end, and those marks: the tokenizer always separates a letter from a mark after it."""
    head = word.rstrip(MARKS)
    if not head[-1:].isalpha():
        head = word
    return (head.lower() if head.isascii() else head), word[len(head) :]


def encode_texts(texts: list[str | None], definition: str) -> list[bytes]:
    """Packed ids of whole texts, for tokenizers that drop white space and case and never join words across spaces.

    The words between spaces are then encoded as they would be inside the text,
    so each distinct word goes through the tokenizer once.
    """
    out: list[bytes] = []
    part: list[str] = []
    size = 0
    for text in texts:
        part.append((text or "").replace("\n", " "))
        size += len(part[-1])
        if size > SLICE_CHARS:
            out += _encode_slice(part, definition)
            part, size = [], 0
    return out + _encode_slice(part, definition)


def _encode_words(words: list[str], definition: str) -> list[bytes]:
    """Packed ids of each word.

    A call for one short word costs more than its encoding, so words of letters
    only are encoded as lines of many and cut apart after each end of a word.
    """
    tokenizer, _, ends = _tokenizer(definition)
    lines = tokenizer.encode_batch_fast([" ".join(words[i : i + LINE]) for i in range(0, len(words), LINE)], add_special_tokens=False)
    out: list[bytes] = []
    for i, line in enumerate(lines):
        some = words[i * LINE : (i + 1) * LINE]
        ids = np.array(line.ids, "<u4")
        cuts = ((np.flatnonzero(ends[ids]) + 1) * 4).tolist()
        if len(cuts) == len(some) and all(map(str.isalpha, some)):
            packed = ids.tobytes()
            out += [packed[a:b] for a, b in zip([0, *cuts], cuts)]
        else:
            out += [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
    return out


def _encode_slice(texts: list[str], definition: str) -> list[bytes]:
    _, known, _ = _tokenizer(definition)
    if len(known) > CACHED_WORDS:
        known.clear()
    split = [t.split(" ") for t in texts]
    parts = {w: _parts(w) for w in set().union(*split) if w not in known}
    # Words of letters first, so that few lines hold anything else.
    new = sorted((p for p in {p for both in parts.values() for p in both} if p not in known), key=str.isalpha, reverse=True)
    for lo in range(0, len(new), 20 * LINE):
        some = new[lo : lo + 20 * LINE]
        known.update(zip(some, _encode_words(some, definition)))
    known.update([(w, known[head] + known[tail]) for w, (head, tail) in parts.items()])
    out = [b"".join(map(known.__getitem__, words)) for words in split]
    for word in [w for w in (*parts, *new) if len(w) > LONGEST_CACHED]:
        known.pop(word, None)
    return out


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    return zstandard.ZstdCompressor(level=3)


def pack_frame(packed_ids: bytes) -> tuple[bytes, int, int]:
    """One compressed frame, its plain size and its checksum."""
    import xxhash

    return _compressor().compress(packed_ids), len(packed_ids), xxhash.xxh64_intdigest(packed_ids) & 0xFFFFFFFF


def write_tail(sink, doc_ids: list[int], entries: list[tuple[int, int, int]]) -> None:
    """Close a file of frames: document ids, seek table and footer."""
    ids = np.array(doc_ids, "<i8").tobytes()
    table = np.array(entries, ENTRY).tobytes()
    sink.write(struct.pack("<II", SKIPPABLE, len(ids)) + ids)
    sink.write(struct.pack("<II", SKIPPABLE, len(table) + FOOTER.size) + table + FOOTER.pack(len(entries), 0x80, SEEKABLE))


class TokenFile:
    """Reads single documents from an open file."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        source.seek(end - FOOTER.size)
        count, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("not a token-id file with checksums")
        tail = count * (ENTRY.itemsize + 8) + FOOTER.size + 16
        source.seek(end - tail)
        data = source.read(tail)
        self.doc_ids = np.frombuffer(data, "<i8", count, 8)
        self.entries = np.frombuffer(data, ENTRY, count, 16 + 8 * count)
        self.starts = np.cumsum(np.r_[0, self.entries["packed"].astype(np.int64)])

    def __len__(self) -> int:
        return len(self.doc_ids)

    def read(self, place: int) -> np.ndarray:
        """The ids of the document at a place in the file, checked."""
        import xxhash
        import zstandard

        self.source.seek(int(self.starts[place]))
        entry = self.entries[place]
        plain = zstandard.ZstdDecompressor().decompress(self.source.read(int(entry["packed"])), max_output_size=int(entry["plain"]))
        if len(plain) != entry["plain"] or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["check"]:
            raise ValueError(f"frame {place} is damaged")
        return np.frombuffer(plain, "<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document, or None."""
        place = int(np.searchsorted(self.doc_ids, doc_id))
        return self.read(place) if place < len(self) and self.doc_ids[place] == doc_id else None


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def check_definition(definition: str) -> str:
    """The definition of a tokenizer, if it drops case and white space and marks the ends of words; others fail.

    Only then do the ids of a text follow from those of its words.
    """
    parts = json.loads(definition)
    before = parts.get("normalizer") or {}
    splits = parts.get("pre_tokenizer") or {}
    lowers = any(n["type"] == "Lowercase" for n in before.get("normalizers", [before]) if n)
    drops = any(s["type"] == "Split" and s["behavior"] == "Removed" for s in splits.get("pretokenizers", [splits]) if s)
    if not (lowers and drops and parts["model"].get("end_of_word_suffix") == "</w>"):
        raise ValueError("token files need a tokenizer that drops case and white space and marks the ends of words")
    return definition


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, files: int | None = None) -> DataFrame:
    """Encode every text, add the end id and write the files; returns their manifest.

    The manifest has one row per file: number (in id order), path, n_docs and
    n_tokens. ``folder`` must be reachable from all executors, by a path or a
    URL that pyarrow opens.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(check_definition(f.read()))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges come from the ids alone, so the sampling reads no text and nothing is encoded twice.
    cuts = docs.select(F.expr(f"percentile_approx(doc_id, array({', '.join(str(i / files) for i in range(1, files))}), 10000)") if files > 1 else F.array()).first()[0]
    number = F.expr(f"size(filter(array({', '.join(f'{c}L' for c in sorted(set(cuts or [])))}), c -> c < doc_id))")

    end = struct.pack("<I", end_id)

    @F.pandas_udf("frame binary, plain long, check long")
    def packed(texts: pd.Series) -> pd.DataFrame:
        found = [pack_frame(ids + end) for ids in encode_texts(list(texts), definition.value)]
        return pd.DataFrame(found, columns=["frame", "plain", "check"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if sink is None:
                system, root = _open(folder)
                system.create_dir(root, recursive=True)
                name = f"{root.rstrip('/')}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
                sink, ids, entries = system.open_output_stream(name, compression=None), [], []
            ids += batch["doc_id"].to_pylist()
            frames = batch["frame"].to_pylist()
            sink.write(b"".join(frames))
            entries += zip(map(len, frames), batch["plain"].to_pylist(), batch["check"].to_pylist())
        if sink is not None:
            write_tail(sink, ids, entries)
            sink.close()
            yield pa.RecordBatch.from_pydict({
                "number": [TaskContext.get().partitionId()], "path": [name], "n_docs": [len(ids)],
                "n_tokens": [sum(e[1] for e in entries) // 4],
            })

    return (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
        .select("doc_id", number.alias("file"), packed("text").alias("p"))
        .select("doc_id", "file", "p.*")
        .repartitionById(files, "file")
        .sortWithinPartitions("doc_id", "frame")
        .mapInArrow(write, "number long, path string, n_docs long, n_tokens long")
        .checkpoint()
    )


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), and its packed token_ids."""
    # One row per file, so a single task can add up where each begins.
    order = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            system, _ = _open(folder)
            with system.open_input_file(row["path"]) as source:
                file, start = TokenFile(source), row["start"]
                for lo in range(0, len(file), 1000):
                    found = [file.read(i) for i in range(lo, min(lo + 1000, len(file)))]
                    begins = start + np.cumsum([0] + [len(x) for x in found])
                    start = int(begins[-1])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": file.doc_ids[lo : lo + 1000], "start": begins[:-1], "token_ids": [x.tobytes() for x in found],
                    })

    files = max(1, manifest.count())
    found = starts.repartition(files, "number").mapInArrow(read, "doc_id long, start long, token_ids binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
