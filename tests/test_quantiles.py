"""Exact quantiles against a brute-force sort, on inputs small enough to check and large enough to bracket."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import quantiles
from ledgerflow.operators.quantiles import exact_quantiles


def brute(values, p):
    ordered = sorted(values)
    h = (len(ordered) - 1) * p
    low = int(np.floor(h))
    high = min(low + 1, len(ordered) - 1)
    return ordered[low] + (h - low) * (ordered[high] - ordered[low])


def test_known_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "total double")
    assert exact_quantiles(df, "total", [0.25, 0.75]) == [1.75, 4.75]


def test_empty_input(spark):
    df = spark.createDataFrame([(None,)], "total double")
    assert exact_quantiles(df, "total", [0.25, 0.75]) == [None, None]


@pytest.mark.parametrize("seed", [1, 2])
def test_bracketed_path_is_exact(spark, seed):
    rng = random.Random(seed)
    # A third of the values are one hot amount, the rest spread with repeats.
    values = [5000.0] * 1500 + [float(rng.randint(0, 2000)) * 1.5 for _ in range(3000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "total double").repartition(4)
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "total", probabilities, accuracy=100, largest_ranked=50)
    assert got == pytest.approx([brute(values, p) for p in probabilities], rel=0, abs=1e-9)


def test_a_missed_bracket_is_widened(spark, monkeypatch):
    sketch, asked = quantiles.F.percentile_approx, []

    def misses_first(column, ends, accuracy):
        asked.append(ends)
        return sketch(column, [0.9, 0.95] if len(asked) == 1 else ends, accuracy)

    monkeypatch.setattr(quantiles.F, "percentile_approx", misses_first)
    df = spark.range(1, 2001).select(F.col("id").cast("double").alias("total"))
    assert exact_quantiles(df, "total", [0.25], accuracy=100, largest_ranked=200) == [500.75]
    assert asked[1][0] < asked[0][0] and asked[1][1] > asked[0][1]


def test_nan_and_null_are_ignored(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (None,), (3.0,), (10.0,)], "total double")
    assert exact_quantiles(df, "total", [0.25, 0.75]) == [1.75, 4.75]
