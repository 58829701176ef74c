"""Control totals that equal the exact sum of double amounts, rounded to cents.

Each double is split, truncating toward zero, into its whole part and two parts
of its fraction, scaled to whole numbers.  Every step is exact for doubles, so
Spark sums three columns of integers and the driver puts three sums together.
"""

from __future__ import annotations

import decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENT = decimal.Decimal("0.01")
# Bits of a fraction in each of its two parts; amounts from a hundred-millionth up are split whole.
PART_BITS = 40
CONTROL_TOTAL_SCHEMA = T.StructType([
    T.StructField("filas", T.LongType()),
    T.StructField("total", T.DecimalType(38, 2)),
])


def exact_cent_total(df: DataFrame, column: str = "total") -> tuple[int, decimal.Decimal]:
    """Row count and the exact sum of a double column rounded half away from zero to cents (0 when empty)."""
    scale = float(2**PART_BITS)
    parts = (
        df.select(F.col(column).cast("double").alias("rest"))
        .withColumn("whole", F.col("rest").cast("long"))
        .withColumn("rest", (F.col("rest") - F.col("whole").cast("double")) * scale)
        .withColumn("high", F.col("rest").cast("long"))
        .withColumn("low", ((F.col("rest") - F.col("high").cast("double")) * scale).cast("long"))
    )
    sums = parts.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("whole", "high", "low")]).first()
    whole, high, low = (int(sums[name] or 0) for name in ("whole", "high", "low"))
    cents = 100 * (whole + Fraction(high, 2**PART_BITS) + Fraction(low, 4**PART_BITS))
    rounded = int(abs(cents) + Fraction(1, 2)) * (1 if cents >= 0 else -1)
    return sums["rows"], decimal.Decimal(rounded).scaleb(-2).quantize(CENT)


def control_totals_frame(spark: SparkSession, df: DataFrame, column: str = "total") -> DataFrame:
    """One row: the row count and the exact cent-rounded total."""
    rows, total = exact_cent_total(df, column)
    return spark.createDataFrame([(rows, total)], CONTROL_TOTAL_SCHEMA)
