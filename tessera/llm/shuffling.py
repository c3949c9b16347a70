"""A uniform shuffle of rows into shards of exact sizes, without a global sort.

How many rows go from each block of input partitions to each shard is drawn first, from the distribution that a
uniform shuffle would give (multivariate hypergeometric, with all row and column sums exact). Each block then
permutes its own rows and deals them out by these counts, and each shard permutes what it received.

Only DataFrame functions are used; the counts are drawn inside one SQL expression over at most ``BLOCKS`` blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import fresh_path

BLOCKS = 1024
#: Rows of a shard that are permuted together; a larger shard is cut by ranges of its random order.
CELL_ROWS = 1_000_000


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hypergeometric(population: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` rows out of ``population`` are among the ``marked``, at the quantile ``chance``.

    Probabilities follow from each other by simple ratios, so their sum and the quantile are found by walking over
    the values within twelve standard deviations of the mean.
    """
    size, hits, n = (c.cast("double") for c in (population, marked, draws))
    mean = F.when(size > 0, n * hits / size).otherwise(0.0)
    spread = F.sqrt(F.when(size > 1, mean * (1 - hits / size) * (size - n) / (size - 1)).otherwise(0.0))
    reach = F.ceil(12 * spread) + 12
    low = F.greatest(F.lit(0).cast("long"), draws - (population - marked), F.floor(mean) - reach)
    high = F.least(draws, marked, F.floor(mean) + reach)

    def quantile(values: Column) -> Column:
        after = lambda weight, k: weight * (hits - k) * (n - k) / ((k + 1) * (size - hits - n + k + 1))
        start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"))
        total = F.aggregate(values, start, lambda s, k: F.struct(after(s["w"], k).alias("w"), (s["sum"] + s["w"]).alias("sum")), lambda s: s["sum"])

        def walk(total: Column) -> Column:
            start = F.struct(F.lit(1.0).alias("w"), (chance * total).alias("left"), F.get(values, F.lit(0)).alias("value"))
            step = lambda s, k: F.struct(
                after(s["w"], k).alias("w"),
                F.when(s["left"] > s["w"], s["left"] - s["w"]).otherwise(-1.0).alias("left"),
                F.when(s["left"] > s["w"], k + 1).otherwise(s["value"]).alias("value"),
            )
            return F.aggregate(values, start, step, lambda s: F.least(s["value"], F.element_at(values, -1)))

        return _bound(total, walk)

    return _bound(F.sequence(low, high), quantile)


def _dealt(room: Column, block: Column, seed: int) -> Column:
    """Rows of one block for each shard, given the room left in the shards."""
    total = F.aggregate(room, F.lit(0).cast("long"), lambda s, x: s + x)
    start = F.struct(block["n"].alias("left"), total.alias("size"), F.array().cast("array<bigint>").alias("picks"))

    def pick(state: Column, shard: Column) -> Column:
        marked = F.get(room, shard)
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), block["block"], shard), 11) / float(1 << 53)
        return _bound(
            hypergeometric(state["size"], marked, state["left"], chance),
            lambda k: F.struct((state["left"] - k).alias("left"), (state["size"] - marked).alias("size"), F.concat(state["picks"], F.array(k)).alias("picks")),
        )

    return F.aggregate(F.sequence(F.lit(0), F.size(room) - 1), start, pick, lambda s: s["picks"])


def communication_matrix(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """``block, picks`` from ``block, n``: how many of each block's rows go to each shard.

    Shard sizes differ by one at most, and the first shards are the larger ones.
    """
    blocks = counts.agg(F.array_sort(F.collect_list(F.struct("block", "n"))).alias("blocks"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(F.col("rows") / shards) + F.when(s < F.col("rows") % shards, 1).otherwise(0))
    start = F.struct(room.alias("room"), F.array().cast("array<struct<block: bigint, picks: array<bigint>>>").alias("rows"))
    step = lambda state, block: _bound(
        _dealt(state["room"], block, seed),
        lambda picks: F.struct(
            F.zip_with(state["room"], picks, lambda a, b: a - b).alias("room"),
            F.concat(state["rows"], F.array(F.struct(block["block"].alias("block"), picks.alias("picks")))).alias("rows"),
        ),
    )
    return blocks.select(F.explode(F.aggregate("blocks", start, step, lambda s: s["rows"])).alias("row")).select("row.*")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``row, shard, slot``: every input row as a struct, its shard and its place there, gapless from zero.

    Nulls and repeated rows are dealt like any other, column names cannot clash as the row is kept whole, and an
    empty table gives no rows. Where there are fewer rows than shards, the last shards stay empty.
    """
    tagged = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.monotonically_increasing_id().alias("id"), F.pmod(F.spark_partition_id().cast("long"), F.lit(BLOCKS)).alias("block"))
    tagged = _stored(tagged, "shuffle_rows")
    matrix = _stored(communication_matrix(tagged.groupBy("block").agg(F.count("*").alias("n")), shards, seed), "shuffle_counts")

    place = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "id"), "id")) - 1
    running = lambda picks: F.transform(picks, lambda _, i: F.aggregate(F.slice(picks, 1, i + 1), F.lit(0).cast("long"), lambda s, x: s + x))
    placed = tagged.withColumn("place", place).join(matrix.select("block", running(F.col("picks")).alias("ends")), "block")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
    order = F.xxhash64(F.lit(seed + 1), "id")
    dealt = _stored(placed.select("row", "id", shard.alias("shard"), order.alias("order")), "shuffle_dealt")

    cells = -(-dealt.count() // (shards * CELL_ROWS)) or 1
    cell = F.floor((F.shiftrightunsigned("order", 11) / float(1 << 53)) * cells)
    dealt = dealt.withColumn("cell", cell)
    sizes = dealt.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("order", "id")) - 1
    slots = dealt.withColumn("within", within).join(sizes.select("shard", "cell", before.alias("before")), ["shard", "cell"])
    return slots.select("row", "shard", (F.col("before") + F.col("within")).alias("slot"))
