"""Running values over long ordered groups, computed in blocks.

A window over a group runs in one task, and one customer can hold a large share
of all rows.  Here rows are ordered by group and position over all tasks, each
task's rows form a block, and windows run inside blocks only.  What a group
brings from its other blocks is added from a table with at most one row per
block, since at most one group goes on from each block to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.session import fresh_folder

BLOCK = "_bloque"


def in_blocks(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` in blocks of similar size that follow the order of ``group``, then ``order``.

    The column ``_bloque`` numbers them.  They are written once, so that a row
    keeps its block when a task runs again.
    """
    folder = fresh_folder(df.sparkSession, "blocks")
    df.repartitionByRange(group, *order).withColumn(BLOCK, F.spark_partition_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def within_block(group: str, *order: Column | str) -> WindowSpec:
    """All rows of a group in one block up to the current one."""
    return Window.partitionBy(group, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_other_blocks(blocked: DataFrame, group: str, values: dict[str, Column], combine: Callable[[str], Column], later: bool = False) -> DataFrame:
    """Add what a row's group holds in earlier blocks, or in ``later`` ones; null if nothing.

    ``values`` are aggregates of a group in one block, and ``combine`` joins
    those of several blocks, the nearest block last.
    """
    each = blocked.groupBy(group, BLOCK).agg(*[value.alias(name) for name, value in values.items()])
    nearest_last = F.col(BLOCK).desc() if later else F.col(BLOCK).asc()
    others = Window.partitionBy(group).orderBy(nearest_last).rowsBetween(Window.unboundedPreceding, -1)
    carried = each.select(group, BLOCK, F.count(F.lit(1)).over(others).alias("_bloques"), *[combine(name).over(others).alias(name) for name in values])
    return blocked.join(F.broadcast(carried.filter(F.col("_bloques") > 0).drop("_bloques")), [group, BLOCK], "left")
