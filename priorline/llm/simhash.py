"""Near-duplicate groups by SimHash fingerprints, compared in vantage-point trees.

1. A text's fingerprint has 64 bits; each is the majority of that bit over the
   hashes of all its word shingles. Documents with one fingerprint form a class.
2. A vantage-point tree over a bounded sample of fingerprints cuts the space of
   fingerprints into shards: each node sends those within a radius of its
   vantage point one way and the others the other way. By the triangle
   inequality, two linked fingerprints can only part ways close to the radius,
   so those near it go both ways and every linked pair meets in some shard.
3. A task splits its shard by further vantage points until few pairs are left,
   compares these exactly, and returns a link from each fingerprint to the
   smallest one that it hangs together with there, never all pairs.
4. Connected components over these links give the groups.

The sample only decides where shards end; every fingerprint takes part.

Defined cases: words are runs of characters other than ASCII white space, and
only the letters A to Z lose their case; texts of fewer words than a shingle
has are one shingle; texts that are NULL or have no word share the fingerprint
zero, which is compared like any other; rows with a NULL id take part, and a
group whose ids are all NULL has the id NULL; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priorline.llm.components import connected_components
from priorline.llm.sampling import sample_ids
from priorline.operators.skew import salted_lookup_join

SEED = 42
#: Fingerprints compared pair by pair; more are split first.
FEW = 512
#: Up to this many classes (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_CLASSES = 2_000_000


def fingerprint(text: bytes | None, n: int = 3, part: int = 1 << 16) -> int:
    """The majority of each bit over the hashes of all shingles of n words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(n, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    shingles = zip(starts, ends[n - 1 :].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in shingles), "<u8", len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), part):
        ones += np.unpackbits(hashes[lo : lo + part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def choose_split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the fewest pairs, or None if no split saves a tenth of them."""
    best, least = None, 0.9 * len(points) ** 2
    for vantage in points[:: -(-len(points) // 4)]:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65)).astype(float)
        beyond = len(points) - np.r_[np.zeros(reach), within[: 65 - reach]]
        pairs = within**2 + beyond**2
        radius = int(pairs.argmin())
        if pairs[radius] < least:
            best, least = (vantage, radius), pairs[radius]
    return best


def part_ways(points: np.ndarray, vantage: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the points that go inside and outside; two points at most ``reach`` apart share a side."""
    far = np.bitwise_count(points ^ vantage).astype(np.int16)
    return np.flatnonzero(far <= radius), np.flatnonzero(far > radius - reach)


def build_tree(points: np.ndarray, size: float, reach: int):
    """Nested (vantage, radius, inside, outside) nodes whose leaves are None."""
    split = choose_split(points, reach) if len(points) > size else None
    if split is None:
        return None
    return *split, *(build_tree(points[side], size, reach) for side in part_ways(points, *split, reach))


def shards_of(tree, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, places of the points that belong to it) for all shards that are reached."""
    waiting = [(1, tree, np.arange(len(points)))]
    while waiting:
        path, node, at = waiting.pop()
        if node is None:
            yield path, at
        elif len(at):
            vantage, radius, *sides = node
            for bit, (side, own) in enumerate(zip(sides, part_ways(points[at], vantage, radius, reach))):
                waiting.append((path * 2 + bit, side, at[own]))


def _smallest_linked(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of n places, the smallest that the links x - y connect it with."""
    smallest = np.arange(n)
    while True:
        before = smallest.copy()
        np.minimum.at(smallest, x, before[y])
        np.minimum.at(smallest, y, smallest[x])
        if (smallest == before).all():
            return smallest


def links_within(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all points at most ``reach`` bits apart, directly or through others."""
    found = [np.empty((2, 0), points.dtype)]
    waiting = [points]
    while waiting:
        own = waiting.pop()
        split = choose_split(own, reach) if len(own) > FEW else None
        if split:
            waiting += [own[side] for side in part_ways(own, *split, reach)]
            continue
        rows = max(1, (1 << 22) // max(1, len(own)))
        for lo in range(0, len(own), rows):
            x, y = np.nonzero(np.bitwise_count(own[lo : lo + rows, None] ^ own[None, lo:]) <= reach)
            x, y = x[x < y] + lo, y[x < y] + lo
            if len(x):
                to = _smallest_linked(len(own), x, y)
                moved = np.flatnonzero(to < np.arange(len(own)))
                found.append(np.stack([own[moved], own[to[moved]]]))
    return tuple(np.concatenate(found, axis=1))


def fingerprint_groups(
    docs: DataFrame, n: int = 3, reach: int = 2, shard_size: int = 16_384, max_sample: int = 32_768
) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id.

    ``component_id`` is the smallest id that is reached from the document over
    fingerprints that differ in at most ``reach`` bits.
    """

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, n) for t in texts], np.uint64).view(np.int64))

    prints = docs.select("doc_id", signed(F.col("text").cast("binary")).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    total = classes.count()
    sample = sample_ids(classes.select("fingerprint"), max_sample, "fingerprint").toPandas()["fingerprint"]
    points = sample.to_numpy(np.int64).view(np.uint64)
    tree = build_tree(points, shard_size * len(points) / max(1, total), reach)

    @F.pandas_udf("array<long>")
    def shards(values: pd.Series) -> pd.Series:
        found: list[list[int]] = [[] for _ in values]
        for shard, places in shards_of(tree, values.to_numpy(np.int64).view(np.uint64), reach):
            for i in places.tolist():
                found[i].append(shard)
        return pd.Series(found)

    def compare(shard: pa.Table) -> pa.Table:
        a, b = links_within(shard["fingerprint"].to_numpy().view(np.uint64), reach)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    placed = classes.select("fingerprint", F.explode(shards("fingerprint")).alias("shard"))
    links = placed.groupBy("shard").applyInArrow(compare, "a long, b long")
    named = classes.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left").selectExpr(
        "fingerprint", "least_id", "coalesce(component, fingerprint) AS component"
    )
    groups = named.join(named.groupBy("component").agg(F.min("least_id").alias("component_id")), "component").select(
        "fingerprint", "component_id"
    )
    if total <= BROADCAST_CLASSES:
        found = prints.join(F.broadcast(groups), "fingerprint")
    else:
        found = salted_lookup_join(prints, groups.checkpoint(), "fingerprint")
    return found.select("doc_id", "fingerprint", "component_id")
