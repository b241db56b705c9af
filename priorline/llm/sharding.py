"""Byte-balanced sharding over a fixed number of virtual slots.

Records are hashed into thousands of slots that never change. A small versioned
table maps slots to shards; rebalancing edits that table and leaves every slot
where it is unless its shard holds more than its share of bytes. All work on
records is one pass that keeps no text, a sum per slot, and one numbering
inside each slot, so no task depends on how a key or source is distributed.

Defined cases: a NULL text has no bytes but still counts one for its row;
records are hashed by id and text, so many rows with one id, or without any,
spread over all slots; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def record_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per document: doc_id, size (UTF-8 bytes plus one), text_crc32 and its fixed virtual slot."""
    return docs.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
        "crc32(coalesce(encode(text, 'UTF-8'), X'')) AS text_crc32",
        f"int(pmod(xxhash64(doc_id, text), {slots})) AS virtual_slot",
    )


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot that holds records."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))


def even_map(spark, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the slot map: slots dealt to shards in turn."""
    return spark.range(slots).selectExpr("1 AS version", "int(id) AS virtual_slot", f"int(id % {shards}) AS shard")


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map: near equal bytes in each of ``shards`` shards.

    A shard keeps its slots, largest first, up to an equal share of all bytes.
    The slots beyond that, and those of shards that are gone, go one by one,
    largest first, to the shard with the fewest bytes. The map has one row per
    slot, so this works on a few thousand rows however large the data is.
    """
    known = slot_map.join(sizes, "virtual_slot", "left").select(
        "version", "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes")
    )
    largest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    placed = known.withColumn("filled", F.sum("bytes").over(largest.rowsBetween(Window.unboundedPreceding, 0))).selectExpr(
        "version",
        "virtual_slot",
        "bytes",
        f"if((bytes = 0 OR filled <= sum(bytes) OVER () / {shards}) AND shard < {shards}, shard, -1) AS shard",
    )
    kept = ", ".join(f"coalesce(sum(bytes) FILTER (WHERE shard = {s}), 0L)" for s in range(shards))
    deal = placed.selectExpr(
        "max(version) + 1 AS version",
        "sort_array(collect_list(named_struct('bytes', bytes, 'virtual_slot', virtual_slot)) "
        "FILTER (WHERE shard = -1), false) AS loose",
        f"array({kept}) AS loads",
    )
    emptiest = "int(array_position(a.loads, array_min(a.loads))) - 1"
    dealt = deal.selectExpr(
        "version",
        f"""inline(aggregate(loose,
            named_struct('loads', loads, 'moves', cast(array() AS array<struct<virtual_slot: int, shard: int>>)),
            (a, x) -> named_struct(
                'loads', transform(a.loads, (b, i) -> if(i = {emptiest}, b + x.bytes, b)),
                'moves', array_append(a.moves, named_struct('virtual_slot', x.virtual_slot, 'shard', {emptiest}))),
            a -> a.moves))""",
    )
    stay = placed.where("shard >= 0").selectExpr("version + 1 AS version", "virtual_slot", "shard")
    return stay.unionByName(dealt)


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Place every record: adds its shard and ``slot``, its place in the shard, counted from 0 without gaps.

    Places follow the virtual slots and, inside each, the document ids. Only
    rows of one virtual slot are numbered together; where a slot starts comes
    from the row counts of the slots before it.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(slot_sizes(records), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start")
    )
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    # One row per virtual slot: the map's fixed size bounds this broadcast.
    return (
        records.withColumn("place", F.row_number().over(order))
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", F.expr("start + place - 1"))
        .drop("start", "place")
    )
