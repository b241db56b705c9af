"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Documents with the same set of n-grams form one class, of which only one
   text, that of the smallest id, is compared further.
2. MinHash signatures are cut into bands. The number of rows in a band is the
   largest that still finds a pair at the threshold with the wanted recall.
   Band hashes are shuffled, and each bucket links its members to its smallest
   one, so a bucket of m documents gives m - 1 links, never all pairs.
3. Linked documents are brought together with their full n-gram sets, and every
   pair among them is verified there. A large group is cut into blocks, and
   each pair of blocks is one task, so no group has to fit in one.
4. A task returns one row for each of its documents: how many documents it is
   linked to, and the smallest one that it hangs together with.

Defined cases: texts of fewer words than n form a single n-gram of all their
words; texts that are NULL or have no words are linked to nothing, and each is
its own group; rows with a NULL id, or with an id that occurs again, take part
like all others, each with its own text, and a group whose ids are all NULL has
the id NULL; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorline.llm.components import connected_components

MAX_HASHES = 256
BLOCK = 512
#: Up to this many ids (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
SLICE_CHARS = 2_000_000
#: Orders the texts of a group: the smallest id first, missing ids last.
FIRST = "struct(doc_id IS NULL AS no_id, doc_id, text_hash)"


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows in a band: as many rows as the wanted recall at the threshold allows."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        miss = math.log1p(-(threshold**rows))
        bands = math.ceil(math.log(1 - recall) / miss)
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which characters make words, and the powers of an odd base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    length = SLICE_CHARS + 2
    powers = [np.cumprod(np.full(length, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64))]
    return np.array([chr(c).isalnum() for c in range(0x110000)]), *powers


def ngram_sets(texts: list[str | None], n: int = 5) -> list[np.ndarray]:
    """The set of word n-grams of each text as sorted 64-bit hashes; case and punctuation do not count."""
    wordlike, powers, inverse = _tables()
    out: list[np.ndarray] = []
    part: list[str] = []

    def flush() -> None:
        if not part:
            return
        joined = "\n".join(part) + "\n"
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        inside = wordlike[chars]
        edge = np.flatnonzero(np.diff(np.r_[False, inside, False]))
        first, end = edge[::2], edge[1::2]
        if len(chars) < len(powers):
            up, down = powers, inverse
        else:  # one text longer than the tables
            up, down = (np.cumprod(np.full(len(chars) + 1, p[0], np.uint64)) for p in (powers, inverse))
        total = np.r_[np.uint64(0), np.cumsum(_mix(chars.astype(np.uint64) + np.uint64(1)) * up[: len(chars)])]
        words = _mix((total[end] - total[first]) * down[first])
        ends = np.searchsorted(first, np.cumsum([len(t) + 1 for t in part]))
        start = 0
        for stop in ends.tolist():
            own = words[start:stop]
            size = min(n, len(own))
            grams = np.zeros(max(0, len(own) - size + 1) if size else 0, np.uint64)
            for k in range(size):
                grams = grams * np.uint64(0xD1342543DE82EF95) + own[k : k + len(grams)]
            out.append(np.unique(_mix(grams)))
            start = stop
        part.clear()

    size = 0
    for text in texts:
        text = (text or "").lower()
        if size + len(text) > SLICE_CHARS:
            flush()
            size = 0
        part.append(text)
        size += len(text) + 1
    flush()
    return out


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the MinHash signature of an n-gram set."""
    seeds = _mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    flip, factor = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(short), 4096):
        least = np.minimum(least, ((short[None, lo : lo + 4096] ^ flip[:, None]) * factor[:, None]).min(1))
    signature = least.reshape(bands, rows).astype(np.uint64)
    out = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        out = _mix(out * np.uint64(0xD1342543DE82EF95) + signature[:, k])
    return out.astype(np.int64)


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, as products of the sets' rows of zeros and ones."""
    sets = left + right
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(grams)) > 1
    keep = common[column]
    column, row = (np.cumsum(common) - 1)[column[keep]], row[keep]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (lo, lo + width))
        has = np.zeros((len(sets), width), np.float32)
        has[row[a:b], column[a:b] - lo] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return out


def verify_block(ids: np.ndarray, side: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], threshold: float):
    """Links among the documents of one tile: linked documents of each, and the smallest id it hangs together with.

    Side 0 alone means all pairs of one block; otherwise pairs of a side 0 and a side 1 document.
    """
    a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    within = not len(b)
    b = a if within else b
    size = np.array([len(s) for s in sets])
    shared = _shared([sets[i] for i in a], [sets[i] for i in b])
    linked = shared / np.maximum(1, size[a][:, None] + size[b][None, :] - shared.astype(np.float64)) >= threshold
    if within:
        np.fill_diagonal(linked, False)
    count = np.zeros(len(ids), np.int64)
    count[a] += linked @ copies[b]
    if not within:
        count[b] += copies[a] @ linked
    smallest = ids.copy()
    x, y = np.nonzero(linked)
    x, y = a[x], b[y]
    while True:
        before = smallest.copy()
        np.minimum.at(smallest, x, before[y])
        np.minimum.at(smallest, y, smallest[x])
        if (smallest == before).all():
            return count, smallest


def similarity_groups(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, block: int = BLOCK
) -> DataFrame:
    """One row per document: doc_id, class_id, copy_of, n_links, text_hash and stays.

    ``class_id`` is the smallest id that the document is linked to directly or
    through others, ``copy_of`` the smallest id with the same n-gram set, and
    ``n_links`` the number of other documents at or over the threshold.
    ``text_hash`` is NULL for texts without words. ``stays`` marks the id and
    text that stand for the group.
    """
    bands, rows = choose_bands(threshold, recall)

    @F.pandas_udf("print binary, bands array<long>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        sets = ngram_sets(list(texts), n)
        return pd.DataFrame({
            "print": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "bands": [band_hashes(s, bands, rows) if len(s) else None for s in sets],
        })

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in ngram_sets(list(texts), n)], dtype=object)

    docs = docs.select("doc_id", "text")
    signed = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), signature("text").alias("s"))
        .select("doc_id", "text_hash", "s.print", "s.bands")
        .checkpoint()
    )
    # Ids may be missing or repeat, so each class gets a number, fixed by the checkpoint.
    classes = (
        signed.where("print IS NOT NULL")
        .groupBy("print")
        .agg(F.min(F.expr(FIRST)).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )

    slots = classes.select(F.col("node").alias("a"), F.explode("bands").alias("band"))
    leaders = slots.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    members = _with_roots(connected_components(slots.join(leaders, "band").select("a", "b")))
    blocks = members.groupBy("component").agg(F.expr(f"int(ceil(count(*) / {block}))").alias("n_blocks"))
    tiled = (
        members.join(blocks, "component")
        .join(classes.select("node", "copies", "first.doc_id", "first.text_hash"), "node")
        .withColumn("own", F.expr("int(pmod(xxhash64(node), n_blocks))"))
        .checkpoint()
    )
    few = tiled.count() <= BROADCAST_IDS
    texts, wanted = docs.withColumn("text_hash", F.xxhash64("text")).alias("d"), (F.broadcast(tiled) if few else tiled).alias("t")
    verified = (
        texts.join(wanted, F.expr("d.doc_id <=> t.doc_id AND d.text_hash = t.text_hash"))
        .select("node", "component", "copies", "own", "n_blocks", grams("text").alias("grams"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .selectExpr(
            "component", "least(own, other) AS x", "greatest(own, other) AS y", "int(own > other) AS side",
            "node", "copies", "grams",
        )
    )

    def verify(tile: pa.Table) -> pa.Table:
        # A row that occurs again in the table brings its text again.
        tile = tile.take(np.unique(tile["node"].to_numpy(), return_index=True)[1])
        ids = tile["node"].to_numpy()
        sets = [np.frombuffer(g, np.uint64) for g in tile["grams"].to_pylist()]
        side = tile["side"].to_numpy()
        # A pair of different blocks of which one is empty has no pairs to verify.
        alone = tile["x"][0] != tile["y"][0] and len(set(side.tolist())) < 2
        if alone:
            links, smallest = np.zeros(len(ids), np.int64), ids
        else:
            links, smallest = verify_block(ids, side, tile["copies"].to_numpy(), sets, threshold)
        return pa.table({"a": ids, "b": smallest, "links": links})

    found = verified.groupBy("component", "x", "y").applyInArrow(verify, "a long, b long, links long").checkpoint()
    grouped = _with_roots(connected_components(found.select("a", "b"))).join(classes.select("node", "first"), "node")
    leading = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    per_class = (
        classes.select("print", "node", "first", "copies")
        .join(found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node"), "node", "left")
        .join(grouped.join(leading, "component").select("node", "leader"), "node", "left")
        .selectExpr("print", "first", "coalesce(leader, first) AS leader", "copies - 1 + coalesce(links, 0) AS n_links")
        .checkpoint()
    )
    return signed.drop("bands").join(per_class, "print", "left").selectExpr(
        "doc_id",
        "if(print IS NULL, doc_id, leader.doc_id) AS class_id",
        "if(print IS NULL, doc_id, first.doc_id) AS copy_of",
        "coalesce(n_links, 0) AS n_links",
        "if(print IS NULL, NULL, text_hash) AS text_hash",
        f"print IS NULL OR {FIRST} = leader AS stays",
    )


def _with_roots(components: DataFrame) -> DataFrame:
    """All members of each component, including the one that names it."""
    return components.unionByName(components.selectExpr("component AS node", "component").distinct())


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without near copies: of each group, one row with the smallest id stays.

    Texts without words all stay.
    """
    seen = (
        similarity_groups(docs, **options)
        .where("text_hash IS NOT NULL")
        .groupBy("doc_id", "text_hash")
        .agg(F.first("stays").alias("stays"), F.count("*").alias("n"))
        .where("NOT stays OR n > 1")
        .checkpoint()
        .alias("s")
    )
    hashed = docs.withColumn("_text_hash", F.xxhash64("text")).alias("d")
    same = "d.doc_id <=> s.doc_id AND d._text_hash = s.text_hash"
    single = hashed.join(seen, F.expr(same), "left_anti")
    repeated = hashed.join(seen, F.expr(f"{same} AND s.stays"), "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return single.unionByName(repeated).drop("_text_hash")
