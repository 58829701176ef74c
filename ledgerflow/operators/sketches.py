"""Monthly sketches that answer for any span of months.

Distinct counts and quartiles of months cannot be added up, but their sketches
can be merged.  A month is summarised once, in a few kilobytes, and quarters,
years or any other span are then answered without reading a document again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.functions import month_start, parse_issue_date

# 2^14 registers: distinct counts are off by less than 1% in most cases.
COUNT_PRECISION = 14
# Ranks are off by less than 0.5% of the values in nearly all cases.
QUANTILE_SIZE = 800
PERIODS = {"mes": "month", "trimestre": "quarter", "anio": "year"}


def monthly_employees(classified: DataFrame) -> DataFrame:
    """Per month with payroll: its documents and a sketch of the employees paid."""
    payroll = classified.filter((F.col("categoria") == preset.PAYROLL) & F.col("fecha_emision").isNotNull())
    return payroll.groupBy(month_start(F.col("fecha_emision")).alias("periodo")).agg(
        F.count(F.lit(1)).alias("documentos"), F.hll_sketch_agg("nit_receptor", COUNT_PRECISION).alias("empleados")
    )


def monthly_invoice_totals(lines: DataFrame) -> DataFrame:
    """Per issue month: its invoices with a total and a sketch of these totals; unparseable dates are left out."""
    month = month_start(parse_issue_date(F.col("fecha_emision")))
    invoices = lines.filter((F.col("tipo_de_documento") == preset.INVOICE_TYPE) & F.col("total").isNotNull() & ~F.isnan("total"))
    return invoices.select(month.alias("periodo"), "total").filter("periodo IS NOT NULL").groupBy("periodo").agg(
        F.count(F.lit(1)).alias("facturas"), F.kll_sketch_agg_double("total", QUANTILE_SIZE).alias("totales")
    )


def _by_period(sketches: DataFrame, *merged: Column) -> DataFrame:
    """The months merged into months, quarters and years; ``desde`` is the first day."""
    periods = F.array(*[F.struct(F.lit(name).alias("tipo"), F.trunc("periodo", unit).alias("desde")) for name, unit in PERIODS.items()])
    return sketches.select("*", F.inline(periods)).groupBy("tipo", "desde").agg(*merged)


def payroll_employees_by_period(sketches: DataFrame) -> DataFrame:
    """Payroll documents and approximate distinct employees of each month, quarter and year."""
    return _by_period(
        sketches, F.sum("documentos").alias("documentos"), F.hll_sketch_estimate(F.hll_union_agg("empleados")).alias("empleados_aprox")
    )


def iqr_fence_by_period(sketches: DataFrame, multiplier: float = preset.OUTLIER_IQR_MULTIPLIER) -> DataFrame:
    """Approximate quartiles of invoice totals and the outlier threshold of each month, quarter and year."""
    merged = _by_period(sketches, F.sum("facturas").alias("facturas"), F.kll_merge_agg_double("totales").alias("totales"))
    q1, q3 = (F.kll_sketch_get_quantile_double("totales", F.lit(rank)) for rank in (0.25, 0.75))
    return merged.select("tipo", "desde", "facturas", q1.alias("q1"), q3.alias("q3")).withColumn("umbral", F.col("q3") + multiplier * (F.col("q3") - F.col("q1")))
