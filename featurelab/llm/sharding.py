"""Shards of nearly equal size, by way of a fixed number of virtual slots.

A row's slot is a hash of its id and never changes. A small, versioned table says which shard each
slot belongs to; balancing the shards, or adding one, edits that table and moves whole slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.storage import stored
from featurelab.sources import snapshots

SLOTS = 4_096


def slot_of(id_: Column) -> Column:
    return F.pmod(F.xxhash64(id_), F.lit(SLOTS)).cast("int")


def _lightest_first(shards: int) -> Column:
    """Give each slot in ``moving`` to the shard that is lightest at that point; loads start at ``kept``."""

    def give(state: Column, slot: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])) - F.lit(1)
        loads = F.transform(
            state["loads"], lambda load, i: F.when(i == lightest, load + slot["load"]).otherwise(load)
        )
        given = F.struct(slot["slot"].alias("slot"), lightest.cast("int").alias("shard"))
        return F.struct(loads.alias("loads"), F.concat(state["given"], F.array(given)).alias("given"))

    start = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.coalesce(F.try_element_at("kept", i), F.lit(0).cast("long"))).alias("loads"),
        F.expr("cast(array() as array<struct<slot:int,shard:int>>)").alias("given"),
    )
    return F.aggregate("moving", start, give)["given"]


def balanced_map(slot_sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map (slot, shard) with nearly equal sizes.

    ``slot_sizes`` has slot and size. Slots keep their shard in ``current`` as long as it isn't over
    its equal share; only the others move, large ones first, always to the lightest shard. All tables
    here have one row per slot, which bounds their size.
    """
    all_slots = slot_sizes.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    loads = all_slots.join(slot_sizes, "slot", "left").select("slot", (F.coalesce("size", F.lit(0)) + F.lit(1)).alias("load"))
    if current is None:
        loads = loads.withColumn("shard", F.lit(None).cast("int"))
    else:
        loads = loads.join(current.where(F.col("shard") < shards).select("slot", "shard"), "slot", "left")
    loads = stored(loads, "slot-loads")
    share = loads.agg((F.sum("load") / F.lit(shards)).alias("share"))
    so_far = F.sum("load").over(Window.partitionBy("shard").orderBy("load", "slot"))
    stays = F.col("shard").isNotNull() & (F.col("so_far") <= F.col("share"))
    decided = stored(
        loads.withColumn("so_far", so_far).join(F.broadcast(share)).withColumn("stays", stays), "slots-decided"
    )
    kept = decided.where("stays").groupBy("shard").agg(F.sum("load").alias("load"))
    kept = kept.agg(F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("kept"))
    moving = decided.where("not stays").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("load")).alias("order"), "slot"))),
            lambda s: F.struct(s["slot"].alias("slot"), (-s["order"]).alias("load")),
        ).alias("moving")
    )
    moved = moving.join(F.broadcast(kept)).select(F.inline(_lightest_first(shards)))
    return decided.where("stays").select("slot", "shard").unionByName(moved)


def sharded(df: DataFrame, id_col: str, size: Column, shards: int, map_root: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Every row's shard, by the newest map under ``map_root``, edited first so that shards have equal sizes.

    Returns one row per row of ``df``: ``id_col``, ``size``, the columns of ``extra``, ``virtual_slot``,
    ``shard`` and ``position``, the row's place in its shard, which counts from 0 without gaps in the
    order of slots and ids.

    Sizes are never null. Null ids share a slot, as do rows that repeat an id. An empty table gives an
    empty result, and a map with the same number of slots in every shard.
    """
    rows = df.select(F.col(id_col).alias("id"), size.alias("size"), *[c.alias(k) for k, c in (extra or {}).items()])
    rows = stored(rows.withColumn("virtual_slot", slot_of(F.col("id"))), "shard-rows")
    slots = stored(
        rows.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")),
        "slot-sizes",
    )
    spark: SparkSession = df.sparkSession
    current = snapshots.read_latest(spark, map_root) if snapshots.committed_snapshots(spark, map_root) else None
    snapshots.commit(balanced_map(slots.select("slot", "size"), shards, current), map_root)
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        snapshots.read_latest(spark, map_root)
        .join(slots, "slot")
        .select(F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    )
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id")) - F.lit(1)
    return (
        rows.withColumn("in_slot", in_slot)
        .join(F.broadcast(placed), "virtual_slot")
        .select(
            F.col("id").alias(id_col), "size", *(extra or {}), "virtual_slot", "shard", (F.col("first") + F.col("in_slot")).alias("position")
        )
    )
