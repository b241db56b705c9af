"""Alignment of two tokenizers over a corpus, for moving embeddings or scores from one to the other.

1. Documents are grouped by their full text, and each distinct text is encoded
   by both tokenizers and aligned once, however many documents hold it.
2. The byte offsets where tokens of both end cut a text into groups. Within a
   group, every token of one side is linked with every token of the other.
3. A pair of token ids counts in each document that holds it linked: distinct
   texts are weighted by their number of copies.
4. The counts are joined to the links of each text, and the measures of a text
   to the ids of all documents that hold it.

Defined cases: texts that are NULL or empty, and texts that a tokenizer does not
give back byte by byte, have no tokens: their measures are zero and their group
string is empty. The strings of special tokens are ordinary text. Rows that
repeat an id or have none keep their own row; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorline.llm.byte_bpe import SPLIT_PATTERN, encoding
from priorline.operators.skew import salted_lookup_join
from priorline.session import new_output_path

#: Links expanded at a time.
PART = 1 << 20
#: Up to this many counted pairs (20 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000
#: A text with more copies than this is spread over several tasks.
MAX_COPIES = 10_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
ALIGNED = "text_key binary, copies long, n_a int, n_b int, n_groups int, groups_sha256 string, a array<int>, b array<int>, times array<int>"


@lru_cache(maxsize=2)
def _pieces(model: bytes):
    """A SentencePiece model with the bytes that each of its ids stands for."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    plain = [
        bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
    ]
    return processor, np.array(plain, object), np.array([len(p) for p in plain])


@lru_cache(maxsize=2)
def _byte_lengths(ranks: bytes) -> np.ndarray:
    codec = encoding(ranks, SPLIT_PATTERN)
    return np.array([len(codec.decode_single_token_bytes(i)) for i in range(codec.n_vocab)])


def token_groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of each token on both sides, and the number of groups."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    ends = np.zeros(a_ends[-1] + 1, np.int8)
    ends[a_ends] = 1
    ends[b_ends] += 2
    a_last, b_last = ends[a_ends] == 3, ends[b_ends] == 3
    a_group, b_group = np.cumsum(a_last), np.cumsum(b_last)
    return a_group - a_last, b_group - b_last, int(a_group[-1])


def link_counts(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs, as a * 2**32 + b in ascending order, and how often each occurs."""
    size = np.bincount(b_group, minlength=groups)
    partners, first = size[a_group], (np.cumsum(size) - size)[a_group]
    edges = np.searchsorted(np.cumsum(partners), np.arange(PART, partners.sum() + PART, PART), "right")
    found, lo = [], 0
    for hi in np.unique(np.minimum(edges + 1, len(a))).tolist():
        n = partners[lo:hi]
        at = np.repeat(first[lo:hi] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        found.append(np.unique(np.repeat(a[lo:hi].astype(np.int64) << 32, n) | b[at], return_counts=True))
        lo = hi
    if len(found) == 1:
        return found[0]
    pairs, inverse = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return pairs, np.bincount(inverse, np.concatenate([f[1] for f in found]), len(pairs)).astype(np.int64)


@lru_cache(maxsize=1)
def _decimals() -> tuple[np.ndarray, np.ndarray]:
    """Each 17-bit number as decimal digits packed into 8 bytes, and the bits that they take."""
    text = np.arange(1 << 17).astype("S8")
    return text.view("<u8"), np.char.str_len(text).astype(np.uint64) * np.uint64(8)


def groups_text(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> bytes:
    """All groups in the form ``a1,a2|b1;a3|b2,b3``."""
    a_count, b_count = np.bincount(a_group), np.bincount(b_group)
    digits, bits = _decimals()
    out = np.empty(len(a) + len(b), "<u8")
    for ids, group, before, last in (
        (a, a_group, np.cumsum(b_count) - b_count, "|"),
        (b, b_group, np.cumsum(a_count), ";"),
    ):
        mark = np.where(np.diff(group, append=-1) != 0, ord(last), ord(",")).astype(np.uint64)
        out[np.arange(len(ids)) + before[group]] = digits[ids] | (mark << bits[ids])
    return out.tobytes().translate(None, b"\0")[:-1]


def align_documents(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Side a is a byte-level vocabulary of ranks that reads a space before the
    text, side b a SentencePiece model that adds this space itself. ``n_best``
    counts the links whose pair is the most frequent one of its a id in the
    corpus, and ``count_sum`` adds up the counts of all links.
    """
    spark = docs.sparkSession
    files = []
    for path in (rank_file, piece_file):
        with open(path, "rb") as f:
            files.append(spark.sparkContext.broadcast(f.read()))
    ranks, pieces = files

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        codec, a_bytes = encoding(ranks.value, SPLIT_PATTERN), _byte_lengths(ranks.value)
        processor, b_plain, b_bytes = _pieces(pieces.value)
        for rows in batches:
            out = []
            for key, copies, text in rows.itertuples(index=False):
                a = codec.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
                b = np.array(processor.encode(text), np.int64)
                if b"".join(b_plain[b]) != b" " + text.encode():
                    continue
                a_group, b_group, groups = token_groups(a_bytes[a], b_bytes[b])
                digest = sha256(groups_text(a, b, a_group, b_group)).hexdigest()
                pairs, times = link_counts(a, b, a_group, b_group, groups)
                out.append((key, copies, len(a), len(b), groups, digest, pairs >> 32, pairs & 0xFFFFFFFF, times))
            yield pd.DataFrame(out, columns=[f.split()[0] for f in ALIGNED.split(", ")])

    keyed = docs.select("doc_id", "text").where("text <> ''")
    texts = keyed.groupBy("text").agg(F.count("*").alias("copies")).selectExpr("unhex(sha2(text, 256)) AS text_key", "copies", "text")
    path = new_output_path(spark, "aligned-texts")
    texts.mapInPandas(aligned, ALIGNED).write.parquet(path)
    known = spark.read.parquet(path)

    links = known.select("text_key", "copies", F.explode(F.arrays_zip("a", "b", "times")).alias("p")).select("text_key", "copies", "p.*")
    counts = links.groupBy("a", "b").agg(F.sum("copies").alias("count")).checkpoint()
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    rated = counts.join(best, "a").selectExpr("a", "b", "count", "int(count = most) AS best")
    few = counts.count() <= BROADCAST_PAIRS
    scored = links.join(F.broadcast(rated) if few else rated, ["a", "b"]).groupBy("text_key").agg(
        F.sum("times").alias("n_links"), F.expr("sum(times * best)").alias("n_best"), F.expr("sum(times * count)").alias("count_sum")
    )
    measures = known.drop("copies", "a", "b", "times").join(scored, "text_key").checkpoint()
    hashed = docs.selectExpr("doc_id", "unhex(sha2(coalesce(text, ''), 256)) AS text_key")
    # Texts without tokens get a row of zeros, so that every document finds its text.
    rest = hashed.select("text_key").distinct().join(measures, "text_key", "left_anti")
    whole = measures.unionByName(rest, allowMissingColumns=True)
    return salted_lookup_join(hashed, whole, "text_key", MAX_COPIES).select(
        "doc_id", *[F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
