"""Proportional stratified interleaving: shards that all hold the corpus's mixture of sources.

Within each source, rows are shuffled by a seeded hash and ranked.  A row's
fractional rank, (rank - 1/2) / size of its source, spreads every source
evenly over (0, 1); sorting all rows by it interleaves the sources in
proportion, and cutting that order into equal runs gives shards with the same
mixture and row counts at most one apart.

No rank is computed over a whole source or the whole table.  Rows fall into
blocks by the leading bits of their hash (or by fractional rank), are ranked
inside their block, and the sizes of the preceding blocks are added, so a
source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 20_000


def _ranked(rows: DataFrame, keys: list[str], block: str, order: list[Column], rank: str) -> DataFrame:
    """``rows`` with a 0-based ``rank`` over ``keys``, and the key's row count as ``total``.

    ``block`` must follow the same order as ``order``.
    """
    sizes = rows.groupBy(*keys, block).agg(F.count("*").alias("in_block"))
    so_far = Window.partitionBy(*keys).orderBy(block)
    offsets = sizes.select(
        *[F.col(name).alias(f"of_{name}") for name in (*keys, block)],
        (F.sum("in_block").over(so_far.rowsBetween(Window.unboundedPreceding, 0)) - F.col("in_block")).alias("before"),
        F.sum("in_block").over(Window.partitionBy(*keys)).alias("total"),
    )
    same = [F.col(name) == F.col(f"of_{name}") for name in (*keys, block)]
    within = F.row_number().over(Window.partitionBy(*keys, block).orderBy(*order))
    return (
        rows.withColumn("within", within)
        .join(offsets, same)
        .withColumn(rank, F.col("before") + F.col("within") - 1)
        .drop("within", "before", *[f"of_{name}" for name in (*keys, block)])
    )


def interleaved_shards(rows: DataFrame, shards: int, id_column: str = "doc_id", stratum_column: str = "source", seed: int = 17, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Assign every row a ``shard`` (0 to ``shards`` - 1) and a gapless ``slot`` within it.

    Returns the columns of ``rows`` plus ``shard`` and ``slot``.  Rows whose
    stratum is null form a stratum of their own; a null id is shuffled like any
    other.  Repeated rows are placed one by one.  With fewer rows than shards
    some shards stay empty, and an empty table gives an empty result.
    Placement depends only on the rows and the seed, not on how they are
    partitioned.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    names = rows.columns
    count = rows.count()
    blocks = max(1, -(-count // rows_per_block))
    packed = rows.select(
        F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"),
        F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
        F.col(stratum_column).isNull().cast("int").alias("unnamed"),
        F.xxhash64(F.col(id_column), F.lit(seed)).alias("shuffled"),
    )
    # The hash read as a fraction of its range, so that blocks follow its order.
    placed = packed.withColumn("block", F.floor((F.col("shuffled") / F.lit(2.0**64) + 0.5) * blocks).cast("int"))
    ranked = _ranked(placed, ["stratum", "unnamed"], "block", [F.col("shuffled"), F.col("row")], "rank")
    spread = (
        ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("total"))
        .withColumn("block", F.floor(F.col("fraction") * blocks).cast("int"))
        .drop("rank", "total")
        .withColumn("everything", F.lit(0))
    )
    order = [F.col("fraction"), F.xxhash64("stratum", "unnamed", F.lit(seed)), F.col("stratum"), F.col("unnamed")]
    placed_rows = _ranked(spread, ["everything"], "block", order, "position")
    shard = F.expr(f"(position * {shards}) div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (
        placed_rows.withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first)
        .select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
    )
