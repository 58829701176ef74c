"""Exact and approximate quantiles that never gather a whole column in one task.

``F.percentile`` is exact but keeps every distinct value of a group in one
aggregation buffer.  The exact quantiles here narrow the column down instead:
an approximate quantile sketch brackets the wanted order statistics, the values
below and at the bracket's ends are counted, and the search goes on strictly
inside it until few enough values are left to rank.  Only a few scalars reach
the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch's rank error is one in so many; a small sketch is cheap to merge from many tasks.
DEFAULT_ACCURACY = 10_000
# Values that are ranked in one task, at most.
LARGEST_RANKED = 100_000


def _ranked(values: DataFrame, ranks: set[int]) -> dict[int, float]:
    """Values at 1-based ranks, by ranking all distinct values."""
    running = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c")).withColumn("upto", F.sum("c").over(running))
    wanted = F.array(*[F.lit(rank).cast("long") for rank in sorted(ranks)])
    hits = counts.select("v", F.filter(wanted, lambda r: (r <= F.col("upto")) & (r > F.col("upto") - F.col("c"))).alias("ranks"))
    return {rank: row["v"] for row in hits.where(F.size("ranks") > 0).collect() for rank in row["ranks"]}


def _values_at(values: DataFrame, count: int, ranks: set[int], accuracy: int, largest_ranked: int) -> dict[int, float]:
    """Values at 1-based ranks that lie next to each other."""
    found: dict[int, float] = {}
    below, margin = 0, 2 / accuracy
    v = F.col("v")
    while ranks and count > largest_ranked:
        first, last = min(ranks) - below, max(ranks) - below
        ends = [max(0.0, first / count - margin), min(1.0, last / count + margin)]
        lo, hi = values.agg(F.percentile_approx("v", ends, accuracy)).first()[0]
        less, at_lo, between, upto_hi = values.agg(
            F.count_if(v < lo), F.count_if(v == lo), F.count_if((v > lo) & (v < hi)), F.count_if(v <= hi)
        ).first()
        if first <= less or last > upto_hi:
            margin *= 4  # the bracket missed; the widest one goes from the smallest value to the largest
            continue
        found |= {rank: lo for rank in ranks if rank - below <= less + at_lo}
        found |= {rank: hi for rank in ranks if rank - below > less + at_lo + between}
        ranks = ranks - found.keys()
        values, count, below, margin = values.where((v > lo) & (v < hi)), between, below + less + at_lo, 2 / accuracy
    if ranks:
        found |= {rank + below: value for rank, value in _ranked(values, {rank - below for rank in ranks}).items()}
    return found


def exact_quantiles(
    df: DataFrame, column: str, probabilities: list[float], accuracy: int = DEFAULT_ACCURACY, largest_ranked: int = LARGEST_RANKED
) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics at position (n - 1) * p.

    Nulls and NaN are ignored; every result is None when there is no value.  For
    totals 1, 2, 3, 10 the quartiles are 1.75 and 4.75.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return [None] * len(probabilities)
    positions = [(n - 1) * p for p in probabilities]
    wanted = [{math.floor(position) + 1, min(math.floor(position) + 2, n)} for position in positions]
    if n <= largest_ranked:  # all order statistics from one ranking
        at = _ranked(values, set().union(*wanted))
    else:
        at = {rank: value for ranks in wanted for rank, value in _values_at(values, n, ranks, accuracy, largest_ranked).items()}
    return [at[min(ranks)] + (position - math.floor(position)) * (at[max(ranks)] - at[min(ranks)]) for position, ranks in zip(positions, wanted)]


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) as one row of an array column."""
    return df.agg(F.percentile_approx(F.col(column).cast("double"), probabilities, accuracy).alias("q"))
