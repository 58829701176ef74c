"""The monthly balance kept current incrementally as loads stream in.

Each document's latest version is kept in bucketed tables.  A micro-batch meets
them without shuffling what is stored: a later version counts with sign 1 and
the one it replaces with sign -1; a load older than the stored version changes
nothing.  These signed versions are summed to per-month deltas of the balance's
sums and row counts and added to a small per-month table, written as a new
version per batch id.  Only then is the batch stored.  A replayed batch whose
months are written already is just stored again, which changes nothing, so no
load is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import preset
from ledgerflow.functions import MONEY, money, month_start
from ledgerflow.operators import silver
from ledgerflow.plans.latest import LatestVersions
from ledgerflow.session import path_exists

SIGN = "_sign"
MONTH_STATE_SCHEMA = T.StructType([
    T.StructField("periodo", T.DateType()),
    T.StructField("filas_hechos", T.LongType()),
    T.StructField("filas_nomina", T.LongType()),
    T.StructField("ingresos_ventas", MONEY),
    T.StructField("compras", MONEY),
    T.StructField("prestadores", MONEY),
    T.StructField("nomina", MONEY),
])
MEASURES: tuple[str, ...] = ("filas_hechos", "filas_nomina", "ingresos_ventas", "compras", "prestadores", "nomina")


def month_deltas(signed: DataFrame, categories: DataFrame) -> DataFrame:
    """Signed per-month changes of fact rows, payroll rows and the balance's sums."""
    typed = silver.type_documents(signed, keep=(SIGN,))
    classified = silver.silver_classified(typed, categories, keep=(SIGN,))
    category = F.col("categoria")
    commercial = category.isin(list(preset.COMMERCIAL_CATEGORIES))
    payroll = category == preset.PAYROLL
    sign = F.col(SIGN)
    signed_money = F.col(SIGN).cast("decimal(3,0)")

    def signed_sum(condition, column: str):
        return money(F.coalesce(F.sum(F.when(condition, operand28(column) * signed_money)), F.lit(0)))

    return (
        classified.filter(commercial | payroll)
        .groupBy(month_start(F.col("fecha_emision")).alias("periodo"))
        .agg(
            F.coalesce(F.sum(F.when(commercial, sign)), F.lit(0)).cast("long").alias("filas_hechos"),
            F.coalesce(F.sum(F.when(payroll, sign)), F.lit(0)).cast("long").alias("filas_nomina"),
            signed_sum(category == preset.SALES, "base_neta").alias("ingresos_ventas"),
            signed_sum(category == preset.PURCHASES, "base_neta").alias("compras"),
            signed_sum(category == preset.CONTRACTORS, "base_neta").alias("prestadores"),
            signed_sum(payroll, "total").alias("nomina"),
        )
    )


def operand28(column: str):
    return F.col(column).cast("decimal(28,9)")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def _month_state(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    versions = [v for v in _versions(spark, f"{output}/months") if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], MONTH_STATE_SCHEMA)
    return spark.read.schema(MONTH_STATE_SCHEMA).parquet(f"{output}/months/v={versions[-1]:012d}")


def apply_month_deltas(spark: SparkSession, deltas: DataFrame, output: str, batch_id: int) -> None:
    """Add one batch's deltas to the month table as of the previous batch; write it as this batch's version."""
    previous = _month_state(spark, output, before=batch_id)
    merged = previous.unionByName(deltas).groupBy("periodo").agg(
        *[F.sum(c).cast(MONTH_STATE_SCHEMA[c].dataType).alias(c) for c in MEASURES]
    )
    merged.coalesce(1).write.mode("overwrite").parquet(f"{output}/months/v={batch_id:012d}")


def read_balance(spark: SparkSession, output: str) -> DataFrame:
    """The current monthly balance: months that still hold a fact or payroll row."""
    months = _month_state(spark, output).filter((F.col("filas_hechos") > 0) | (F.col("filas_nomina") > 0))
    names = F.array(*[F.lit(m) for m in preset.MONTH_NAMES])
    expenses = operand34("compras") + operand34("prestadores") + operand34("nomina")
    return months.select(
        "periodo",
        F.date_format("periodo", "yyyy-MM").alias("anio_mes"),
        F.element_at(names, F.month("periodo")).alias("nombre_mes"),
        "ingresos_ventas", "compras", "prestadores", "nomina",
        money(expenses).alias("gastos_totales"),
        money(operand34("ingresos_ventas") - expenses).alias("resultado"),
    )


def operand34(column: str):
    return F.col(column).cast("decimal(34,9)")


def start_incremental_balance(
    bronze_stream: DataFrame, categories: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, buckets: int = 200
) -> StreamingQuery:
    """Keep the monthly balance under ``output`` current, one small delta per micro-batch.

    ``output`` and ``checkpoint`` belong together: start a new one with a new
    other.  ``buckets`` is the number of tasks that read the stored versions.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = LatestVersions(spark, f"{output}/versions", buckets)
        if batch_id not in _versions(spark, f"{output}/months"):
            apply_month_deltas(spark, month_deltas(store.changes(batch, SIGN), categories), output, batch_id)
        store.add(batch)

    writer = bronze_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
