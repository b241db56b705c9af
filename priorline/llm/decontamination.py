"""Find benchmark passages in documents by spaced-seed hashing.

A seed is a fixed mask over neighbouring words that ignores some places. Each
mask hashes the words it keeps, at every place of every benchmark item and of
every document, and equal hashes are joined. A word that was replaced inside an
ignored place does not hide a hit. Around each hit the item is then laid over
the document, and the places where both have the same word decide.

The two masks together fit between the replaced words of every passage that the
rule below accepts (up to 1 replaced word in 7, 2 in 10, 3 in 15, 4 in 20), so
no such passage is missed. Items too short for them are hashed whole.

Defined cases: case and punctuation do not count; items of fewer than 7 words
must stand in the document unchanged; texts that are NULL or hold no word match
nothing; rows without an id are searched too and reported with a NULL id; rows
that repeat id and text count once; an empty table on either side gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Masks over neighbouring words: 1 keeps a word, 0 ignores it.
MASKS = ("111101", "100111")
#: Items with fewer words than this are hashed whole.
MASKED_WORDS = 7
#: Up to this many benchmark windows (about 40 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
#: Up to this many ids of matching documents are broadcast to read their words again.
BROADCAST_IDS = 1_000_000


def words(text: str) -> str:
    """SQL for the lower-case words of a text column, as hashes."""
    return rf"transform(filter(split(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), w -> w <> ''), w -> xxhash64(w))"


def _hashed(table: DataFrame, row_id: str, key: str) -> DataFrame:
    """Id, words and a key that tells rows with a missing or repeated id apart."""
    return table.where("text IS NOT NULL").selectExpr(row_id, f"xxhash64({row_id}, text) AS {key}", f"{words('text')} AS words")


def _windows(hashed: DataFrame, key: str, masks: list[str]) -> DataFrame:
    """Every masked window: the key, the place of its first word, and the hash of the words it keeps."""
    seeds = []
    for mask in masks:
        kept = ", ".join(f"get(words, place + {k})" for k, bit in enumerate(mask) if bit == "1")
        seeds.append(f"CASE WHEN place + {len(mask)} <= size(words) THEN xxhash64('{mask}', {kept}) END")
    places = hashed.selectExpr(key, "words", "posexplode(words) AS (place, word)")
    return places.selectExpr(key, "place", f"explode(array({', '.join(seeds)})) AS seed").where("seed IS NOT NULL")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, enough_words: int = 20) -> DataFrame:
    """Documents that hold a benchmark passage.

    A passage counts if, along one alignment, at least ``share`` of some
    ``enough_words`` neighbouring words of the item agree, or of all its words
    if it has fewer. None is missed for a share of 0.8 or more and 7 words or
    more. Returns doc_id, item_id, first_word (the item's start in the document,
    from 0; negative if it begins before), equal_words and item_words, one row
    per document and item.
    """
    docs = _hashed(docs, "doc_id", "doc_key")
    items = _hashed(benchmark, "item_id", "item_key").where("size(words) > 0").dropDuplicates(["item_key"]).checkpoint()
    lengths = items.selectExpr("size(words) AS n").where(f"n < {MASKED_WORDS}").distinct().collect()
    whole = {n: "1" * n for (n,) in lengths}
    tests = _windows(items.where(f"size(words) >= {MASKED_WORDS}"), "item_key", list(MASKS))
    for n, mask in whole.items():
        tests = tests.unionByName(_windows(items.where(f"size(words) = {n}"), "item_key", [mask]))
    tests = tests.withColumnRenamed("place", "item_place").checkpoint()
    if tests.count() <= BROADCAST_WINDOWS:
        tests = F.broadcast(tests)
    aligned = (
        _windows(docs, "doc_key", [*MASKS, *whole.values()])
        .join(tests, "seed")
        .selectExpr("doc_key", "item_key", "place - item_place AS first_word")
        .distinct()
        .checkpoint()
    )
    pairs = aligned.join(items.withColumnRenamed("words", "item"), "item_key")
    keys = aligned.select("doc_key").distinct()
    if keys.count() <= BROADCAST_IDS:
        docs = docs.join(F.broadcast(keys), "doc_key", "left_semi")
    needed = f"IF(size(item) < {MASKED_WORDS}, size(item), int(ceil({share} * least(size(item), {enough_words}))))"
    equal = "filter(sequence(0, size(item) - 1), i -> get(words, i + first_word) = item[i])"
    close = f"exists(sequence(0, size(equal) - needed), i -> equal[i + needed - 1] - equal[i] < {enough_words})"
    return (
        pairs.join(docs, "doc_key")
        .selectExpr("*", f"{equal} AS equal", f"{needed} AS needed", "size(item) AS item_words")
        .where(f"CASE WHEN size(equal) >= needed THEN {close} END")
        .groupBy("doc_key", "doc_id", "item_key", "item_id")
        .agg(F.expr("max(struct(size(equal) AS equal_words, -first_word AS back, item_words)) AS best"))
        .selectExpr("doc_id", "item_id", "-best.back AS first_word", "best.equal_words", "best.item_words")
    )
