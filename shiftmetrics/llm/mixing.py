"""Mixing the documents of many sources to target shares, dealt over output shards.

Sources share the volume of the input by weight, no source giving more than a few times what it has.
Each source is cut into cells by a hash of the document id; whole repeats plus a prefix of its cells
meet its target. Groups of cells form blocks, and a splitting tree deals the drawn blocks over the
shards: every node gives a random half of its blocks to either side, so the number that a shard gets
from each source follows the multivariate hypergeometric law and all quotas are met exactly.

All tables beside the documents have a bounded number of rows per source, whatever the input's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.plans.storage import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 16
BLOCKS = 4096
WEIGHTS = (5, 2, 1)
LIMIT = 3
#: Up to so many sources the plan is broadcast; with BLOCKS bounded it then takes a few MB.
BROADCAST_SOURCES = 20_000


def cell(seed: int) -> Column:
    """Where a document lies in its source's random order, from 0 to 2**CELL_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 64 - CELL_BITS)


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: float = LIMIT) -> DataFrame:
    """The words to take from each source: adds target to (source, source_size).

    Weights repeat over the sources in order of their names, null last. A source's target stops at
    `limit` times its size; the others share the excess by weight, until none is above its limit.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (by_name % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(limit)
    everyone = Window.partitionBy()
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    # filling up from the source that is full first: it is full if an equal share of the rest exceeds its limit
    left = F.col("total") - (F.sum("most").over(rising) - F.col("most"))
    open_weight = F.sum("weight").over(everyone) - F.sum("weight").over(rising) + F.col("weight")
    shared = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everyone), F.lit(0.0))
    part = F.try_divide(F.col("weight"), F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone))
    return (
        sources.withColumn("weight", weight).withColumn("most", most)
        .withColumn("total", F.sum("source_size").over(everyone).cast("double"))
        .withColumn("full", left * F.col("weight") >= F.col("most") * open_weight)
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.least(shared * part, F.col("most"))))
        .select("source", "source_size", "target")
    )


def deal(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Adds shard to drawn blocks (source, block, copy) by walking down the splitting tree."""
    if shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    out = blocks.withColumn("shard", F.lit(0))
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        drawn = node.orderBy(F.xxhash64("source", "block", "copy", F.lit(seed + level)), F.col("source").asc_nulls_last(), "block", "copy")
        goes_left = F.row_number().over(drawn) * 2 <= F.count("*").over(node)
        out = out.withColumn("shard", F.col("shard") * 2 + F.when(goes_left, 0).otherwise(1))
    return out


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: float = LIMIT, shards: int = 16, seed: int = 17) -> DataFrame:
    """docs with size (words), source_size, target, copies and shards (one for each copy).

    docs needs doc_id, source and text and keeps its other columns, save any with the added names. A null or empty text has no words;
    a null source is a source of its own. Documents that share an id are taken together. The same
    input, weights and seed give the same mix. Needs a checkpoint folder that all machines share.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "shards")]
    docs = docs.select("doc_id", "source", "text", F.struct(*kept).alias("mixed_row"))
    own = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col("source").alias("source"), own.alias("size"), cell(seed).alias("cell"))
    checkpoint_root(docs.sparkSession)
    cells = sized.groupBy("source", "cell").agg(F.sum("size").alias("words")).checkpoint()
    sources = targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, limit)
    sources = sources.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0)))
    rest = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    sources = sources.withColumn("rest", rest).withColumn(
        "n_blocks", F.greatest(F.lit(1), F.least(F.lit(256), F.ceil(BLOCKS * F.coalesce(F.try_divide("source_size", F.sum("source_size").over(Window.partitionBy())), F.lit(0.0)))))
    )
    # running sums over runs of cells, then within each run, so that no task gets all cells of a source
    cells = cells.select(F.col("source").alias("cell_source"), "cell", "words", F.shiftright("cell", CELL_BITS // 2).cast("int").alias("cell_run"))
    runs = cells.groupBy("cell_source", F.col("cell_run").alias("run")).agg(F.sum("words").alias("run_words"))
    runs = runs.join(sources, F.col("cell_source").eqNullSafe(F.col("source"))).drop("cell_source")
    own_runs = Window.partitionBy("source")
    runs = runs.withColumn("before", F.sum("run_words").over(own_runs.orderBy("run")) - F.col("run_words"))
    placed = cells.join(runs, F.col("cell_source").eqNullSafe(F.col("source")) & (F.col("cell_run") == F.col("run"))).drop("cell_source", "cell_run")
    placed = placed.withColumn("up_to", F.col("before") + F.sum("words").over(Window.partitionBy("source", "run").orderBy("cell")))
    placed = placed.withColumn("fits", (F.col("rest") > 0) & (F.col("up_to") <= F.col("rest")))
    # cells that fit are in; one more fills the gap that they leave, if that brings the source nearer to its target
    filled = placed.groupBy(F.col("source").alias("filled_source"), F.col("run").alias("filled_run")).agg(F.max(F.when(F.col("fits"), F.col("up_to"))).alias("filled"))
    filled = filled.withColumn("filled", F.coalesce(F.max("filled").over(Window.partitionBy("filled_source")), F.lit(0)))
    placed = placed.join(filled, F.col("source").eqNullSafe(F.col("filled_source")) & (F.col("run") == F.col("filled_run")))
    placed = placed.withColumn("gap", F.col("rest") - F.col("filled"))
    miss = F.abs(F.col("words") - F.col("gap"))
    ends = placed.groupBy("source", "source_size", "target", "whole", "n_blocks").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("cell"))), F.lit(-1)).alias("last_cell"),
        F.coalesce(F.min(F.when(~F.col("fits") & (miss < F.col("gap")), F.struct(miss, "cell")))["cell"], F.lit(-1)).alias("extra_cell"),
    )
    place = lambda at: F.when(at >= 0, F.floor(at * F.col("n_blocks") / 2**CELL_BITS)).otherwise(-1)
    first_cell = F.ceil(F.col("block") * 2**CELL_BITS / F.col("n_blocks"))
    blocks = ends.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    copies = F.col("whole") + F.when((first_cell <= F.col("last_cell")) | (F.col("block") == place(F.col("extra_cell"))), 1).otherwise(0)
    drawn = blocks.where(copies > 0).select("source", "block", F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("copy"))
    by_block = deal(drawn, shards, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard")))["shard"].alias("own"))
    # at most 256 blocks for each source
    dealt = by_block.groupBy(F.col("source").alias("dealt_source")).agg(F.map_from_entries(F.collect_list(F.struct("block", "own"))).alias("dealt"))
    plan = ends.withColumnRenamed("source", "mixed_source")
    plan = plan.join(dealt, F.col("mixed_source").eqNullSafe(F.col("dealt_source")), "left").drop("dealt_source")
    # few sources: documents stay where they are. Many: each is small, and a join on the source spreads well
    plan = plan.checkpoint()
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    joined = docs.withColumn("mixed_size", own).join(plan, F.col("source").eqNullSafe(F.col("mixed_source")), "left")
    taken = (F.col("whole") + F.when((cell(seed) <= F.col("last_cell")) | (cell(seed) == F.col("extra_cell")), 1).otherwise(0)).cast("int")
    own_shards = F.coalesce(F.slice(F.try_element_at("dealt", place(cell(seed))), F.lit(1), taken), F.array().cast("array<int>"))
    return joined.select(
        *(F.col("mixed_row").getField(c).alias(c) for c in kept), F.col("mixed_size").alias("size"), "source_size", "target", taken.alias("copies"), own_shards.alias("shards")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: float = LIMIT, shards: int = 16, seed: int = 17) -> DataFrame:
    """The mixed documents: each as often as the mix takes it, shard by shard in random order.

    Returns the columns of docs with their values, whatever their names.
    """
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("whole_row"))
    taken = plan_mix(rows, weights, limit, shards, seed).select("doc_id", "whole_row", F.explode("shards").alias("mix_shard"))
    parts = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(16))  # of a shard, so that no task holds all of it
    spread = taken.repartition("mix_shard", parts)
    return spread.sortWithinPartitions("mix_shard", F.xxhash64("doc_id", F.lit(seed + 1))).select("whole_row.*")
