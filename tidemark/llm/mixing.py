"""Interleaving of sources so that every prefix of the data holds its target weights.

Documents of a source are taken in a fixed random order and cut into blocks. Each
block is a unit job in a proportionate-fair schedule: with weight w, the j-th block
(from 0) may go out from slot floor(j / w) on and must be out by slot
ceil((j + 1) / w). Giving each slot to the released block with the earliest deadline
keeps every source within less than one block of its weight at every moment.

Slots are dealt in cycles, one row of a table each. How many blocks of each source are out
at the end of a cycle follows from the weights and the slots so far alone, by largest
remainder, so no rounding error adds up and every cycle is dealt without those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordering import global_row_number
from tidemark.sources.tables import read_table

BLOCK_ROWS = 16
#: Slots of a cycle: enough for the lightest source to get a block in most cycles, within these limits.
CYCLE_SLOTS = 256, 4096
#: Default weights are the sources' sizes to this power: large sources lead, but less than by their size.
SIZE_POWER = 0.7


def _sent(cycle: str, slots: int) -> Column:
    """Blocks of each source that are out when `cycle` begins: whole parts of weight times slots, the rest by largest remainder."""
    exact = F.transform("weights", lambda w: w * F.col(cycle) * slots)
    whole = F.transform(exact, lambda x: F.floor(x))
    open_slots = (F.col(cycle) * slots - F.aggregate(whole, F.lit(0).cast("bigint"), lambda total, x: total + x)).cast("int")
    by_remainder = F.array_sort(F.transform(exact, lambda x, i: F.struct((F.floor(x) - x).alias("remainder"), i.alias("i"))))
    favoured = F.transform(F.slice(by_remainder, 1, F.greatest(open_slots, F.lit(0))), lambda r: r["i"])
    return F.transform(whole, lambda x, i: x + F.array_contains(favoured, i).cast("int"))


#: Deals one cycle. `sent` and `due` hold each source's blocks that are out at its beginning and its end.
_DEAL = """
aggregate(
  sequence(1, slots),
  named_struct('sent', sent, 'due', due, 'weights', weights, 'dealt', cast(array() as array<struct<number: int, block: bigint>>)),
  (state, slot) -> transform(
    -- Of the released blocks the one with the earliest deadline; if none is released, the one released next.
    array(array_min(transform(state.sent, (block, i) -> if(
      block < state.due[i],
      named_struct(
        'early', floor(block / state.weights[i]) > first_slot + slot - 1,
        'at', if(floor(block / state.weights[i]) > first_slot + slot - 1, floor(block / state.weights[i]), ceil((block + 1) / state.weights[i])),
        'number', i, 'block', block),
      null)))),
    next -> named_struct(
      'sent', transform(state.sent, (block, i) -> if(i = next.number, block + 1, block)),
      'due', state.due, 'weights', state.weights,
      'dealt', array_append(state.dealt, named_struct('number', next.number, 'block', next.block))))[0],
  state -> state.dealt)
"""


def block_schedule(spark: SparkSession, weights: list[float], blocks: list[int]) -> DataFrame:
    """(number, block, slot) for all `blocks[i]` blocks of each source i, by positive weights of any sum.

    Sources without blocks left are passed over.
    """
    shares = [w / sum(weights) for w in weights]
    slots = min(max(CYCLE_SLOTS[0], int(2 / min(shares, default=1))), CYCLE_SLOTS[1])
    cycles = max((int((n + 1) / w / slots) + 2 for n, w in zip(blocks, shares)), default=0)
    held = lambda sent: F.transform(F.arrays_zip(sent.alias("sent"), F.lit(blocks).alias("blocks")), lambda s: F.least(s["sent"], s["blocks"].cast("bigint")))
    table = spark.range(cycles).select(F.col("id").alias("cycle"), (F.col("id") + 1).alias("next"), F.lit(shares).alias("weights"))
    table = table.select("weights", (F.col("cycle") * slots).alias("first_slot"), held(_sent("cycle", slots)).alias("sent"), held(_sent("next", slots)).alias("due"))
    left = F.aggregate(F.zip_with("due", "sent", lambda due, sent: F.greatest(due - sent, F.lit(0))), F.lit(0).cast("bigint"), lambda total, n: total + n)
    dealt = table.withColumn("slots", left.cast("int")).where("slots > 0").select("first_slot", F.posexplode(F.expr(_DEAL)).alias("place", "next"))
    # A source lighter than one block a cycle can be rounded back and dealt its block again; the first time counts.
    return dealt.groupBy("next.number", "next.block").agg(F.min(F.col("first_slot") + F.col("place")).alias("slot"))


def mix_positions(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(id, source, block, slot, position) for each different (id, source) of `docs`.

    `position` counts from 1 through the mixed order; `block` numbers the blocks of
    a source and `slot` is the block's place in the schedule, both from 0. Rows that
    repeat an id and source share one position. NULL is a source like any other.
    `weights` are positive numbers of any sum; sources it does not name get the mean
    weight. Without it, sizes to the power `SIZE_POWER` serve. When a source runs
    runs out, the others go on in the proportions of their weights. No row is dropped; an
    empty table gives an empty result. The list of sources, not their rows, is read to the
    driver, and dealing a block takes time in proportion to it: mix by site, not by address.
    """
    spark, source = docs.sparkSession, docs.schema[source_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source")).distinct()
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is not None, s))
    if weights is None:
        weights = {s: n**SIZE_POWER for s, n in sizes.items()}
    mean = sum(weights.values()) / len(weights) if weights else 1.0
    # Sources lie one after the other in the order of their names.
    first, numbers = 1, []
    for i, s in enumerate(names):
        numbers.append((s, i, first))
        first += sizes[s]
    starts = spark.createDataFrame(numbers, f"s {source.simpleString()}, number int, first bigint")

    ordered = global_row_number(rows, [F.col("source").asc_nulls_first(), F.xxhash64("id"), F.col("id")], "row")
    blocks = ordered.join(F.broadcast(starts), F.col("source").eqNullSafe(F.col("s"))).withColumn("nth_row", F.col("row") - F.col("first"))
    blocks = blocks.withColumn("block", F.expr(f"nth_row div {int(block_rows)}"))
    schedule = block_schedule(spark, [float(weights.get(s, mean)) for s in names], [-(-sizes[s] // block_rows) for s in names])
    scheduled = blocks.join(schedule, ["number", "block"]).select("id", "source", "block", "slot", "nth_row")
    mixed = global_row_number(scheduled, [F.col("slot"), F.col("nth_row")], "position")
    return mixed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "block", "slot", "position")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in a mix of the sources by damped size."""
    return mix_positions(read_table(spark, source_dir, "documents"))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """All rows of `docs` in mixed order, range-partitioned and sorted by the added column `mix_position`."""
    at = mix_positions(docs, weights).select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("position").alias("mix_position"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source"))
    return docs.join(at, same).drop("__id", "__source").repartitionByRange("mix_position").sortWithinPartitions("mix_position")
