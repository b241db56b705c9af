"""Hard negatives for contrastive training, mined through an R-tree.

For every anchor, the rows of its own label with the highest inner products are
its positives. A hard negative has another label and a score close below a
positive's: high enough to be hard, low enough not to be a mislabelled match.

Rows are packed by sort-tile-recursive order: cut into slabs of equal size
along the coordinate that varies most, each slab along the next one. Spark
packs tiles this way, and each task packs its tile further into small boxes.
The lowest and highest value of each coordinate in a box bound every inner
product with a row in it. A search takes boxes from a queue, highest bound
first, and skips those that lie outside all score windows or strictly below
the k-th best score so far, so ties at that score are still found. Each pair
of a block of anchors and a tile is one task's work, and the short lists of all
tiles are merged.

Defined cases: rows with a NULL id, label or vector take no part; only vectors
of equal length are compared; ties go to the smaller id; an anchor's own id is
never its partner; rows that repeat an id stay separate candidates, equal
anchors count once, and so does a positive that is found twice; a positive with
a score below zero has no negatives; empty tables give no rows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priorline.llm.sampling import sample_ids
from priorline.llm.topk import EXACT_DOUBLE

BOX_ROWS = 64
FAN_OUT = 16
LOWEST, HIGHEST = -(2**62), 2**62
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FOUND = "anchor long, positive_id long, positive_score long, id long, score long"


def pack(vectors: np.ndarray, size: int, coordinates: int = 3) -> np.ndarray:
    """An order of the rows in which every ``size`` neighbours lie close together."""
    spread = np.argsort(-vectors.std(0), kind="stable")[:coordinates].tolist()

    def tile(rows: np.ndarray, left: list[int]) -> list[np.ndarray]:
        rows = rows[np.argsort(vectors[rows, left[0]], kind="stable")]
        boxes = -(-len(rows) // size)
        if len(left) == 1 or boxes < 2:
            return [rows]
        slabs = round(boxes ** (1 / len(left))) or 1
        slab_rows = -(-boxes // slabs) * size
        return [x for lo in range(0, len(rows), slab_rows) for x in tile(rows[lo : lo + slab_rows], left[1:])]

    return np.concatenate(tile(np.arange(len(vectors)), spread)) if spread else np.arange(len(vectors))


class BoxTree:
    """Packed rows under levels of bounding boxes; level 0 holds the boxes of rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = pack(vectors, BOX_ROWS)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(order), BOX_ROWS)
        self.low = [np.minimum.reduceat(self.vectors, starts)]
        self.high = [np.maximum.reduceat(self.vectors, starts)]
        while len(self.low[-1]) > 1:
            starts = np.arange(0, len(self.low[-1]), FAN_OUT)
            self.low.append(np.minimum.reduceat(self.low[-1], starts))
            self.high.append(np.maximum.reduceat(self.high[-1], starts))

    def search(self, queries: np.ndarray, usable, least: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The k best usable rows of each query with scores from ``least`` to ``most``, as (query, -score, id) arrays.

        ``usable(some, rows)`` tells which rows of a slice each of some queries may take.
        The queries of a block share one queue, ordered by the highest bound of any of them.
        """
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        found = (np.empty(0, np.int64), np.empty(0, queries.dtype), np.empty(0, np.int64))
        kth = least.copy()  # what a row must score to enter each query's list
        queue: list[tuple[float, int, int]] = []
        bounds: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

        def push(level: int, boxes: range, some: np.ndarray) -> None:
            for box in boxes:
                low, high = self.low[level][box], self.high[level][box]
                at_least, at_most = up[some] @ low + down[some] @ high, up[some] @ high + down[some] @ low
                fits = (at_most >= kth[some]) & (at_least <= most[some])
                if fits.any():
                    bounds[level, box] = some[fits], at_most[fits]
                    heapq.heappush(queue, (-at_most[fits].max(), level, box))

        push(len(self.low) - 1, range(1), np.arange(len(queries)))
        while queue:
            _, level, box = heapq.heappop(queue)
            some, at_most = bounds.pop((level, box))
            some = some[at_most >= kth[some]]
            if level and len(some):
                push(level - 1, range(box * FAN_OUT, min((box + 1) * FAN_OUT, len(self.low[level - 1]))), some)
            elif len(some):
                rows = slice(box * BOX_ROWS, (box + 1) * BOX_ROWS)
                scores = queries[some] @ self.vectors[rows].T
                own, at = np.nonzero((scores >= kth[some, None]) & (scores <= most[some, None]) & usable(some, rows))
                new = some[own], -scores[own, at], self.ids[rows][at]
                query, score, item = (np.concatenate(x) for x in zip(found, new))
                order = np.lexsort((item, score, query))
                query, score, item = query[order], score[order], item[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                full = place == k - 1
                kth[query[full]] = -score[full]
                found = query[place < k], score[place < k], item[place < k]
        return found


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _search_tile(tile: pa.Table, k: int, same_label: bool, low: int, high: int) -> pa.Table:
    """Best partners in one tile for one block of anchors; scores may range from low to high percent of each positive's."""
    anchors, items = tile.filter(pc.is_valid(tile["anchor"])), tile.filter(pc.is_null(tile["anchor"]))
    if not len(anchors) or not len(items):
        return pa.table({f.split()[0]: pa.array([], pa.int64()) for f in FOUND.split(", ")})
    queries, vectors = _matrix(anchors), _matrix(items)
    if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] < EXACT_DOUBLE:
        queries, vectors = queries.astype(float), vectors.astype(float)  # exact, and multiplied faster
    positives = [p or [{"id": None, "score": None}] for p in anchors["positives"].to_pylist()]
    number = np.repeat(np.arange(len(anchors)), [len(p) for p in positives])
    positives = [p for some in positives for p in some]
    scores = [p["score"] for p in positives]
    least = np.array([LOWEST if s is None else -(-low * s // 100) for s in scores], queries.dtype)
    most = np.array([HIGHEST if s is None else high * s // 100 for s in scores], queries.dtype)
    ids, labels = anchors["id"].to_numpy()[number], anchors["label"].to_numpy()[number]
    tree = BoxTree(items["id"].to_numpy(), items["label"].to_numpy(), vectors)

    def usable(some: np.ndarray, rows: slice) -> np.ndarray:
        return ((labels[some, None] == tree.labels[rows]) == same_label) & (ids[some, None] != tree.ids[rows])

    query, score, item = tree.search(queries[number], usable, least, most, k)
    return pa.table({
        "anchor": anchors["anchor"].to_numpy()[number[query]],
        "positive_id": pa.array([positives[q]["id"] for q in query.tolist()], pa.int64()),
        "positive_score": pa.array([positives[q]["score"] for q in query.tolist()], pa.int64()),
        "id": item,
        "score": (-score).astype(np.int64),
    })


def str_tiles(items: DataFrame, tile_rows: int, max_sample: int = 32_768) -> tuple[DataFrame, int]:
    """The items with their ``tile``, numbered from 0, and the number of tiles.

    About as many slabs are cut along the coordinate that varies most as tiles
    from each slab along the next one. A bounded sample decides where to cut.
    """
    parts = round((items.count() / tile_rows) ** 0.5)
    slab = part = "0"
    if parts > 1:
        vectors = [r["vector"] for r in sample_ids(items.select("id", "vector"), max_sample, "id").collect()]
        width = max(map(len, vectors))
        sample = np.array([v + [0] * (width - len(v)) for v in vectors])
        x, y = np.argsort(-sample.std(0), kind="stable")[[0, -1 if width < 2 else 1]].tolist()
        shares = np.arange(1, parts) / parts
        cuts = np.quantile(sample[:, x], shares, method="lower")
        slabs = np.searchsorted(cuts, sample[:, x], "left")
        inner = [np.quantile(own, shares, method="lower").tolist() if len(own := sample[slabs == i, y]) else [] for i in range(parts)]
        place = "size(filter({}, cut -> cut < coalesce(try_element_at(vector, {}), 0)))"
        arrays = ", ".join(f"array({', '.join(f'{v}L' for v in own)})" for own in inner)
        slab = place.format(f"array({', '.join(f'{v}L' for v in cuts.tolist())})", x + 1)
        part = place.format(f"array({arrays})[_slab]", y + 1)
    placed = items.withColumn("_slab", F.expr(slab)).withColumn("_part", F.expr(part))
    # Equal coordinates can fill a tile beyond its size; a hash of the id cuts it further.
    sizes = placed.groupBy("_slab", "_part").agg(F.expr(f"int(ceil(count(*) / {2 * tile_rows}))").alias("_pieces"))
    before = Window.orderBy("_slab", "_part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = sizes.withColumn("_first", F.coalesce(F.sum("_pieces").over(before), F.lit(0))).checkpoint()
    tile = F.expr("int(_first + pmod(xxhash64(id), _pieces))").alias("tile")
    tiles = numbered.agg(F.sum("_pieces")).first()[0] or 0
    return placed.join(F.broadcast(numbered), ["_slab", "_part"]).select(*items.columns, tile), tiles


def hard_negatives(
    items: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    tile_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """The best negatives of every anchor and positive, from ``low`` to ``high`` percent of the positive's score.

    Both inputs have ``id`` (long), ``label`` (int) and ``vector`` (array of
    long); other columns are ignored. Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score, negative_score.
    """
    usable = "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    items, anchors = (x.selectExpr("bigint(id) AS id", "int(label) AS label", "vector").where(usable) for x in (items, anchors))
    tiled, tiles = str_tiles(items, tile_rows)
    if not tiles:
        return items.sparkSession.createDataFrame([], RESULT)
    tiled = tiled.checkpoint()
    numbered = anchors.distinct().withColumn("anchor", F.monotonically_increasing_id()).checkpoint()
    blocks = max(1, -(-numbered.count() // block_rows))
    no_pairs = F.expr("CAST(NULL AS array<struct<id: bigint, score: bigint>>)")
    spread = tiled.select(
        F.size("vector").alias("width"), "tile", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(None).cast("long").alias("anchor"), "id", "label", "vector", no_pairs.alias("positives"),
    )

    def best(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best partners of each anchor, or of each anchor and positive."""
        asked = queries.select(
            F.size("vector").alias("width"), F.explode(F.expr(f"sequence(0, {tiles - 1})")).alias("tile"),
            F.expr(f"int(anchor % {blocks})").alias("block"), "anchor", "id", "label", "vector", "positives",
        )

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, k, same_label, low, high)

        lists = spread.unionByName(asked).groupBy("width", "tile", "block").applyInArrow(search, FOUND)
        ranked = Window.partitionBy("anchor", "positive_id").orderBy(F.desc("score"), "id")
        return lists.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    near = best(numbered.withColumn("positives", no_pairs), positives, True)
    pairs = near.groupBy("anchor").agg(F.collect_set(F.struct("id", "score")).alias("positives"))
    found = best(numbered.join(pairs, "anchor").checkpoint(), negatives, False)
    return found.join(numbered.select("anchor", F.col("id").alias("anchor_id")), "anchor").selectExpr(
        "anchor_id", "positive_id", "rank", "id AS negative_id", "positive_score", "score AS negative_score"
    )
