"""Byte-level BPE encoding and decoding as a tree of joins.

A text is halved until the pieces are short. In each piece, the places where a
visible character is followed by a space or line break are certain token
boundaries: no match of the split pattern spans one, and the pattern reads the
text after one as it would read it alone. So the ids between the first and the
last such place of a piece can never change. What lies outside them stays open
as the piece's boundary windows. Joining two neighbours encodes the two windows
that meet as one text; where a piece holds no certain boundary, its window
grows by the whole piece and waits for the next join. Joining is associative,
and each character is encoded once, in a window wide enough to be final.

Decoding concatenates the bytes of the ids up the same kind of tree.

Defined cases: a NULL text encodes like an empty one, to no ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words with one leading space, numbers, marks and runs of white space are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 2048
CERTAIN = re.compile(r"(?<=\S)(?=[ \n])")


class Joined(NamedTuple):
    """Final ids between two boundary windows that are still open."""

    head: str
    ids: list[int]
    tail: str


def _last_certain(text: str) -> int:
    at = len(text)
    while at > 0:
        at = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at))
        if at > 0 and not text[at - 1].isspace():
            return at
    return -1


def _piece(text: str, encode: Callable[[str], list[int]]) -> str | Joined:
    first = CERTAIN.search(text)
    if not first:
        return text
    lo, hi = first.start(), _last_certain(text)
    return Joined(text[:lo], encode(text[lo:hi]), text[hi:])


def join(left: str | Joined, right: str | Joined, encode: Callable[[str], list[int]]) -> str | Joined:
    """Join two neighbouring pieces; a plain string is a window without any certain boundary."""
    if isinstance(left, str) and isinstance(right, str):
        return left + right
    if isinstance(left, str):
        return right._replace(head=left + right.head)
    if isinstance(right, str):
        return left._replace(tail=left.tail + right)
    return Joined(left.head, left.ids + encode(left.tail + right.head) + right.ids, right.tail)


def encode_text(text: str, encode: Callable[[str], list[int]], piece_chars: int = PIECE_CHARS) -> list[int]:
    """The ids of the whole text, equal to ``encode(text)``."""

    def tree(lo: int, hi: int) -> str | Joined:
        if hi - lo <= piece_chars:
            return _piece(text[lo:hi], encode)
        middle = (lo + hi) // 2
        return join(tree(lo, middle), tree(middle, hi), encode)

    whole = tree(0, len(text))
    if isinstance(whole, str):
        return encode(whole)
    return encode(whole.head) + whole.ids + encode(whole.tail)


def decode_ids(ids: np.ndarray, decode: Callable[[list[int]], bytes], piece_ids: int = PIECE_CHARS) -> bytes:
    """The bytes of all ids."""
    if len(ids) <= piece_ids:
        return decode(ids.tolist())
    middle = len(ids) // 2
    return decode_ids(ids[:middle], decode, piece_ids) + decode_ids(ids[middle:], decode, piece_ids)


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str):
    """The vocabulary as a ready encoder, built once per Python worker."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in ranks.splitlines() if x)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


class ByteBpe:
    """Encoder and decoder columns for one rank file.

    The driver reads the file (about 1 MB) and broadcasts it, so executors do
    not need it.
    """

    def __init__(self, spark, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())
        self.pattern = pattern

    def encode(self, text: str | Column) -> Column:
        """Ids of a text column as packed little-endian unsigned 32-bit integers."""
        ranks, pattern = self.ranks, self.pattern

        @F.pandas_udf("binary")
        def packed(texts: pd.Series) -> pd.Series:
            encode = encoding(ranks.value, pattern).encode_ordinary
            return pd.Series([np.array(encode_text(x or "", encode), "<u4").tobytes() for x in texts], dtype=object)

        return packed(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that packed ids stand for."""
        ranks, pattern = self.ranks, self.pattern

        @F.pandas_udf("binary")
        def plain(packed: pd.Series) -> pd.Series:
            decode = encoding(ranks.value, pattern).decode_bytes
            return pd.Series([decode_ids(np.frombuffer(x or b"", "<u4"), decode) for x in packed], dtype=object)

        return plain(ids)


def encode_documents(docs: DataFrame, codec: ByteBpe, text: str = "text") -> DataFrame:
    """Add token_ids (packed ids) and n_tokens to every row; columns of these names are replaced."""
    return docs.withColumn("token_ids", codec.encode(text)).withColumn("n_tokens", F.expr("length(token_ids) div 4"))
