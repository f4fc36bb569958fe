"""Spread documents over shards by a consistent-hash ring with bounded loads.

Each shard stands at many places of a ring of cells, and a document goes to the
next shard clockwise from its hashed id. The first place of a shard is its own
alone; where others meet, one of their shards has the cell. The ring grows with
the number of shards, so few do. A shard takes documents until it
holds its share (row counts at most one apart); the others go on clockwise to
places with room. Who stays and who goes on follows from the counts per cell,
so the plan is a table of at most a few rows per cell, and documents only need
their rank within a cell to find their shard and their slot there.

Nulls and odd rows: null ids share a place on the ring; repeated rows fill slots
of their own; a null text counts as empty; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm.text import ring_hash, table, text_of
from retainwise.sources.store import stored

SHARDS = 16
#: Cells of the smallest ring, and places of a shard there; more shards have fewer places each.
RING = 1 << 14
PLACES = 64
FEWEST_PLACES = 8

#: An odd number about 0.618 times 2^32: its multiples differ on any ring, and spread evenly.
SPREAD = 2654435769


def ring_size(shards: int) -> tuple[int, int]:
    """Cells of the ring, a power of two, and places of each shard."""
    places = max(FEWEST_PLACES, min(PLACES, (1 << 16) // shards))
    return max(RING, 1 << (4 * shards * places - 1).bit_length()), places


def ring_cell(id_: Column, ring: int = RING) -> Column:
    return (ring_hash(id_) % ring).cast("int")


def ring_owners(spark: SparkSession, shards: int) -> DataFrame:
    """Per cell: the next shard clockwise, and whether the shard stands in this very cell."""
    size, per_shard = ring_size(shards)
    places = spark.range(shards * per_shard, numPartitions=1).select(F.floor(F.col("id") / per_shard).cast("int").alias("shard"), F.col("id") % per_shard, "id")
    places = places.toDF("shard", "nth", "id").withColumn("hash", ring_hash(F.col("shard"), F.col("nth"), F.lit("place")))
    cell = F.when(F.col("nth") == 0, F.col("shard").cast("long") * SPREAD % size).otherwise(F.col("hash") % size).cast("int")
    # A shard's first place comes before all others in its cell.
    first = F.min(F.struct(F.col("nth") > 0, "hash", "shard"))["shard"].alias("stands")
    places = places.groupBy(cell.alias("cell")).agg(first)
    cells = spark.range(size, numPartitions=1).select(F.col("id").cast("int").alias("cell")).join(F.broadcast(places), "cell", "left")
    ring = Window.partitionBy(F.lit(0))
    ahead = F.last("stands", ignorenulls=True).over(ring.orderBy(F.col("cell").desc()))
    again = F.min(F.when(F.col("stands").isNotNull(), F.struct("cell", "stands"))).over(ring)["stands"]
    return cells.select("cell", F.coalesce(ahead, again).alias("shard"), F.col("stands").isNotNull().alias("place"))


def shard_plan(counts: DataFrame, shards: int) -> DataFrame:
    """Segments of cells: rows of rank `first` .. `last` of a cell go to `shard`, from slot `slot` on.

    `counts` has the rows per cell. All tables here have at most a few rows per cell of the ring.
    """
    spark = counts.sparkSession
    size = ring_size(shards)[0]
    ring = Window.partitionBy(F.lit(0))
    own = Window.partitionBy("shard")
    before = own.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    # Shards that own no cell still take their share of the documents that go on.
    cells = ring_owners(spark, shards).join(counts, "cell", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rows = F.sum("n").over(ring)
    share = F.floor(rows / shards) + (F.col("shard") < rows % shards).cast("long")
    cells = cells.withColumn("share", share)
    cells = cells.withColumn(
        "stay", F.greatest(F.lit(0), F.least("n", F.col("share") - F.coalesce(F.sum("n").over(before), F.lit(0))))
    ).withColumn("on", F.col("n") - F.col("stay"))
    # A shard's room is dealt evenly to the places where it stands.
    places, nth = F.sum(F.col("place").cast("long")).over(own), F.coalesce(F.sum(F.col("place").cast("long")).over(before), F.lit(0))
    room = F.col("share") - F.sum("stay").over(own)
    dealt = F.floor(room * (nth + 1) / places) - F.floor(room * nth / places)
    cells = cells.withColumn("room", F.when(F.col("place"), dealt).otherwise(0).cast("long"))
    # Starting behind the cell with the most room before it, the k-th row that goes on finds the k-th room at or after its cell.
    cells = cells.withColumn("ahead", F.sum(F.col("on") - F.col("room")).over(ring.orderBy("cell")))
    turn = F.min(F.struct("ahead", "cell")).over(ring)["cell"]
    cells = stored(cells.withColumn("turn", (F.col("cell") - turn - 1 + size) % size), "ring_cells")
    running = ring.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumns({
        "on_from": F.coalesce(F.sum("on").over(running), F.lit(0)), "room_from": F.coalesce(F.sum("room").over(running), F.lit(0)),
    })
    going = cells.where("on > 0").select(F.col("on_from").alias("k"), F.struct("cell", "stay", "on_from").alias("going"), F.lit(None).cast("int").alias("to"))
    rooms = cells.where("room > 0").select(F.col("room_from").alias("k"), F.lit(None).cast(going.schema["going"].dataType).alias("going"), F.col("shard").alias("to"))
    points = going.unionByName(rooms).groupBy("k").agg(F.max("going").alias("going"), F.max("to").alias("to"))
    so_far = ring.orderBy("k")
    points = points.select(
        "k", F.last("going", True).over(so_far).alias("going"), F.last("to", True).over(so_far).alias("shard"),
        F.coalesce(F.lead("k").over(so_far), F.lit(cells.agg(F.sum("on")).first()[0] or 0)).alias("end"),
    )
    first = F.col("going.stay") + F.col("k") - F.col("going.on_from")
    moved = points.select(F.col("going.cell").alias("cell"), "shard", first.alias("first"), (first + F.col("end") - F.col("k")).alias("last"))
    stays = cells.where("stay > 0").select("cell", "shard", F.lit(0).cast("long").alias("first"), F.col("stay").alias("last"))
    filled = Window.partitionBy("shard").orderBy("cell", "first").rowsBetween(Window.unboundedPreceding, -1)
    slot = F.coalesce(F.sum(F.col("last") - F.col("first")).over(filled), F.lit(0))
    return stored(stays.unionByName(moved).withColumn("slot", slot), "shard_plan")


def placed(rows: DataFrame, id_: Column, tie: Column, shards: int = SHARDS) -> DataFrame:
    """`rows` with their shard and slot. `tie` orders rows of equal ids."""
    rows = rows.withColumns({"_cell": ring_cell(id_, ring_size(shards)[0]), "_id": ring_hash(id_), "_tie": tie})
    plan = shard_plan(rows.groupBy(F.col("_cell").alias("cell")).agg(F.count("*").alias("n")), shards)
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_id", "_tie")) - 1
    rows = rows.withColumn("_rank", rank)
    # The plan has at most three segments for each cell of the ring.
    here = (F.col("_cell") == F.col("cell")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("last"))
    rows = rows.join(F.broadcast(plan.withColumnRenamed("slot", "base")), here)
    return rows.withColumn("slot", F.col("base") + F.col("_rank") - F.col("first")).drop("_cell", "_id", "_tie", "_rank", "cell", "first", "last", "base")


def shard_assignments(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Per document: size (UTF-8 bytes and one), text_crc32, shard and slot."""
    text = text_of(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    rows = placed(stored(rows, "document_sizes"), F.col("id"), F.struct("text_crc32", "size"), shards)
    return rows.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def shard(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """The rows of `docs` with all their columns, and their shard and slot (which replace columns of those names)."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    rows = placed(rows, F.col("id"), F.xxhash64(F.col(f"row.{text_col}")), shards)
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in ("shard", "slot")]
    return rows.select(*kept, "shard", "slot")


def documents_shards(spark: SparkSession, location: str) -> DataFrame:
    """Shard and slot of every document; the shards' row counts are at most one apart."""
    rows = shard_assignments(table(spark, location, "documents"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
