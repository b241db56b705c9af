"""Exact top-k search by inner product over integer vectors.

Queries and items are cut into blocks by a hash of their id. Every pair of a
query block and an item block is one tile: a task multiplies the two matrices,
keeps the best k of each query, and the short lists are merged up a tree of
fixed fan-in. Memory is bounded by the tile size whatever the table sizes, and
no task ever holds more than one tile.

Defined cases: ids or vectors that are NULL take no part; only vectors of
equal length are compared; ties go to the smaller item id; an item with the
query's own id is skipped; rows that repeat an id count as one item (or
query) with the best score over its copies; fewer than k items give fewer
rows; empty inputs give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_SCHEMA = "query_id long, tile int, item_id long, score long"
EXACT_DOUBLE = 2**53


def finite_scaled(vector: str, scale: int):
    """``floor(scale * x)`` of each component, or NULL unless all are finite numbers."""
    return F.expr(
        f"CASE WHEN forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
        f"THEN transform({vector}, x -> floor({scale}D * double(x))) END"
    )


def _product(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles are used while every sum fits their 53 bits."""
    width = queries.shape[1]
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(items).max(initial=0)) * width
    if bound < EXACT_DOUBLE:
        return (queries.astype(np.float64) @ items.astype(np.float64).T).astype(np.int64)
    return queries @ items.T


def tile_top(query_ids, queries, item_ids, items, k, slab=256):
    """The k best items of each query inside one tile as (query, item, score) arrays."""
    order = np.argsort(item_ids, kind="stable")
    items = items[order]
    ids, first = np.unique(item_ids[order], return_index=True)
    lowest = np.iinfo(np.int64).min
    found = []
    for lo in range(0, len(query_ids), slab):
        own = query_ids[lo : lo + slab]
        scores = _product(queries[lo : lo + slab], items)
        if len(ids) < len(order):
            scores = np.maximum.reduceat(scores, first, axis=1)
        at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
        same = np.flatnonzero(ids[at] == own)
        scores[same, at[same]] = lowest
        take = min(k, len(ids))
        least = np.partition(scores, len(ids) - take, axis=1)[:, len(ids) - take]
        row, col = np.nonzero((scores >= least[:, None]) & (scores > lowest))
        value = scores[row, col]
        best = np.lexsort((col, -value, row))
        row, col, value = row[best], col[best], value[best]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((own[row[keep]], ids[col[keep]], value[keep]))
    query, item, score = (np.concatenate(x) for x in zip(*found))
    if len(np.unique(query_ids)) < len(query_ids):
        order = np.lexsort((-score, item, query))
        query, item, score = query[order], item[order], score[order]
        fresh = np.r_[True, (query[1:] != query[:-1]) | (item[1:] != item[:-1])]
        query, item, score = query[fresh], item[fresh], score[fresh]
    return query, item, score


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1)


def exact_top_k(
    items: DataFrame, queries: DataFrame, k: int = 10, tile_rows: int = 4096, query_rows: int = 1024, fan_in: int = 16
) -> DataFrame:
    """The k items of highest inner product for every query.

    Both inputs have ``id`` (long) and ``vector`` (array of long); other
    columns are ignored. Returns query_id, rank (from 1), item_id, score.
    """
    usable = "id IS NOT NULL AND vector IS NOT NULL"
    items, queries = (x.select(F.col("id").cast("long"), "vector").where(usable) for x in (items, queries))
    tiles = max(1, -(-items.count() // tile_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    left = queries.withColumn("block", F.expr(f"int(pmod(xxhash64(id), {blocks}))")).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    )
    right = items.withColumn("tile", F.expr(f"int(pmod(xxhash64(id), {tiles}))")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )

    def best(key, rows):
        query_rows, item_rows = rows.filter(rows["is_query"]), rows.filter(pc.invert(rows["is_query"]))
        if not len(query_rows) or not len(item_rows):
            query = item = score = np.empty(0, np.int64)
        else:
            query, item, score = tile_top(*_matrix(query_rows), *_matrix(item_rows), k)
        tile = np.full(len(query), key[1].as_py(), np.int32)
        return pa.table({"query_id": query, "tile": tile, "item_id": item, "score": score})

    both = left.withColumn("is_query", F.lit(True)).unionByName(right.withColumn("is_query", F.lit(False)))
    tiled = both.select(F.size("vector").alias("width"), "tile", "block", "is_query", "id", "vector")
    lists = tiled.groupBy("width", "tile", "block").applyInArrow(best, TILE_SCHEMA)
    while True:
        tiles = -(-tiles // fan_in)
        lists = lists.withColumn("tile", F.expr(f"int(tile div {fan_in})"))
        ranked = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "item_id")
        lists = lists.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        if tiles == 1:
            return lists.select("query_id", "rank", "item_id", "score")
