"""Landing folder and published table: partitioned writes that replace whole months.

The landing folder keeps, for every issue month, the lines of the last
accepted workbook (by export time, then id) that held that month: each load
replaces the months it brings and leaves the others alone.  Instead of
writing workbook after workbook, the final state is computed in one pass and
written with dynamic partition overwrite, which gives the same folder and
lets a stopped run simply be run again.

The published table is the landing folder with person ids pseudonymised and
a ``periodo`` partition column; it is created when absent, reloaded month by
month and reconciled against the folder afterwards.
"""

from __future__ import annotations

import logging
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import preset
from ledgerflow.functions import parse_issue_date, utc_iso_text
from ledgerflow.operators.bronze import add_period, pseudonymize
from ledgerflow.operators.contract import accepted_workbooks, check_contract, workbook_load_audit
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.totals import exact_cent_total
from ledgerflow.session import COMPRESSION, fresh_folder, path_exists

log = logging.getLogger(__name__)

FOLDER_COLUMNS: tuple[str, ...] = preset.EXPORT_COLUMNS + (preset.SOURCE_FILE, preset.LOAD_TIME)
FOLDER_SCHEMA = T.StructType(
    preset.EXPORT_SCHEMA.fields
    + [T.StructField(preset.SOURCE_FILE, T.StringType()), T.StructField(preset.LOAD_TIME, T.StringType())]
    + [T.StructField("anio", T.StringType()), T.StructField("mes", T.StringType())]
)
PUBLISHED_COLUMNS: tuple[str, ...] = FOLDER_COLUMNS + ("periodo",)
# The published table is clustered like the warehouse table it replaces, so
# Parquet statistics let readers skip row groups by direction and type.
CLUSTER_COLUMNS: tuple[str, ...] = ("grupo", "tipo_de_documento")


RECONCILIATION_SCHEMA = T.StructType([
    T.StructField("filas_local", T.LongType()),
    T.StructField("total_local", T.DecimalType(38, 2)),
    T.StructField("filas_tabla", T.LongType()),
    T.StructField("total_tabla", T.DecimalType(38, 2)),
    T.StructField("passed", T.BooleanType()),
])


class ReconciliationError(RuntimeError):
    """The published table does not match the folder it was loaded from."""


class EmptyFolderError(RuntimeError):
    """The landing folder holds no files to publish."""


def _dynamic_overwrite(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def month_partition_columns(df: DataFrame) -> DataFrame:
    """Add ``anio`` (four digits) and ``mes`` (two digits) of the issue date."""
    day = parse_issue_date(F.col("fecha_emision"))
    return df.withColumns({"anio": F.date_format(day, "yyyy"), "mes": F.date_format(day, "MM")})


def replaced_months(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """The lines that survive when accepted workbooks load one after another, each replacing its months.

    Per (anio, mes) the surviving workbook is the latest by (export time,
    workbook id) among accepted workbooks holding lines of that month.  The
    winners table has one row per month, so it is broadcast and the lines are
    filtered without a shuffle; only the small per-month maxima are shuffled.
    """
    accepted = accepted_workbooks(rows, workbooks).select(
        "workbook_id",
        "exported_at",
        F.col("file_name").alias(preset.SOURCE_FILE),
        utc_iso_text(F.col("exported_at")).alias(preset.LOAD_TIME),
    )
    lines = month_partition_columns(rows.join(broadcast_if_small(accepted, bound=workbooks), "workbook_id"))
    winners = lines.groupBy("anio", "mes").agg(
        F.max(F.struct("exported_at", "workbook_id")).getField("workbook_id").alias("workbook_id")
    )
    # One row per (four-digit year, month): never more than 119,988 rows.
    survivors = lines.join(F.broadcast(winners), ["anio", "mes", "workbook_id"], "left_semi")
    return survivors.select(*FOLDER_COLUMNS, "anio", "mes")


def write_month_partitions(lines: DataFrame, folder: str) -> None:
    """Write lines into ``anio=YYYY/mes=MM`` partitions, replacing only the months present.

    The rebalance hint lets adaptive execution cut each month into evenly
    sized files: a month holding a third of the data is split over many
    tasks, and small months are merged instead of leaving one file per input
    task and month.
    """
    ordered = lines.hint("rebalance", "anio", "mes").sortWithinPartitions("anio", "mes", *CLUSTER_COLUMNS)
    _dynamic_overwrite(ordered.write).partitionBy("anio", "mes").parquet(folder, compression=COMPRESSION)


def read_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder with ``anio`` and ``mes`` as the text of their folder names."""
    return spark.read.schema(FOLDER_SCHEMA).parquet(folder)


def rejected_workbooks(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Workbooks that will not load, with the contract columns they lack, the ones they add and their bad dates."""
    audit = workbook_load_audit(rows, workbooks).filter(~F.col("aceptado"))
    verdict = check_contract(workbooks).select("workbook_id", "missing", "extra")
    return audit.join(verdict, "workbook_id").select("workbook_id", "file_name", "missing", "extra", "fechas_invalidas")


def report_rejections(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Write every rejected workbook with its reasons to a new table, log their number and return the table."""
    folder = fresh_folder(rows.sparkSession, "rejected-workbooks")
    rejected_workbooks(rows, workbooks).write.parquet(folder)
    rejected = rows.sparkSession.read.parquet(folder)
    count = rejected.count()
    if count:
        log.warning("%d workbooks not loaded; their missing and extra columns and bad dates are in %s", count, folder)
    return rejected


def ingest_exports(rows: DataFrame, workbooks: DataFrame, folder: str) -> DataFrame:
    """Load the accepted workbooks into the landing folder and return the folder as written.

    Rejected workbooks write nothing; the reasons (missing and extra header
    columns, unparseable issue dates) are written to a table of their own first.
    """
    report_rejections(rows, workbooks)
    write_month_partitions(replaced_months(rows, workbooks), folder)
    return read_month_partitions(rows.sparkSession, folder)


def holds_data_files(spark: SparkSession, folder: str) -> bool:
    """Whether the folder holds at least one Parquet file; stops listing at the first one."""
    if not path_exists(spark, folder):
        return False
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def conform_schema(df: DataFrame) -> DataFrame:
    """Publishable types: ``periodo`` a date, every number a double, everything else text."""
    def cast(field: T.StructField):
        if field.name == "periodo":
            return F.col(field.name).cast("date")
        if isinstance(field.dataType, T.NumericType):
            return F.col(field.name).cast("double")
        return F.col(field.name).cast("string")

    return df.select(*[cast(f).alias(f.name) for f in df.schema.fields])


def union_batches(batches: list[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Append load batches by column name, keeping duplicates.

    Each batch is conformed first, so an amount read as an integer in one
    load and as a double in the next lands in one double column; a column
    missing from a batch is null there.  With a ``schema`` the result has
    exactly its columns and types, also those that no batch holds.
    """
    def with_schema(batch: DataFrame) -> DataFrame:
        held = set(batch.columns)
        return batch.select(*[(F.col(f.name) if f.name in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])

    conformed = [with_schema(batch) if schema else conform_schema(batch) for batch in batches]
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), conformed)


def publishable_rows(folder_rows: DataFrame, salt: str = preset.DEFAULT_SALT) -> DataFrame:
    """Folder rows as the published table holds them: pseudonymised, with their month."""
    return conform_schema(add_period(pseudonymize(folder_rows.drop("anio", "mes"), salt))).select(*PUBLISHED_COLUMNS)


def create_table_if_absent(spark: SparkSession, table: str, location: str, schema: T.StructType) -> None:
    """Create the month-partitioned Parquet table unless it exists; an existing table is never altered."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (periodo) LOCATION '{location}'"
    )


def replace_table_months(df: DataFrame, table: str, location: str) -> None:
    """Overwrite exactly the months present in ``df``; the table's other months stay as they are.

    The months are written into the table's location with dynamic partition
    overwrite set on this write alone (the session's setting is untouched),
    matching columns by name; the table then registers any new month and is
    refreshed.
    """
    ordered = df.hint("rebalance", "periodo").sortWithinPartitions("periodo", *CLUSTER_COLUMNS)
    _dynamic_overwrite(ordered.write).partitionBy("periodo").parquet(location, compression=COMPRESSION)
    df.sparkSession.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    df.sparkSession.catalog.refreshTable(table)


def reconcile(folder_rows: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Row counts and exact cent-rounded totals of folder and table, and whether they agree within tolerance."""
    local_rows, local_total = exact_cent_total(folder_rows)
    table_count, table_total = exact_cent_total(table_rows)
    passed = local_rows == table_count and abs(local_total - table_total) <= Decimal(preset.RECONCILE_TOLERANCE)
    return folder_rows.sparkSession.createDataFrame(
        [(local_rows, local_total, table_count, table_total, passed)], RECONCILIATION_SCHEMA
    )


def publish_bronze(
    spark: SparkSession, folder: str, table: str, location: str, salt: str = preset.DEFAULT_SALT
) -> DataFrame:
    """Publish the landing folder as the pseudonymised, month-partitioned bronze table.

    Fails when the folder holds no files, and after loading fails unless the
    table's row count equals the folder's and their rounded totals are within
    0.01.  Returns the published table.
    """
    if not holds_data_files(spark, folder):
        raise EmptyFolderError(f"no Parquet files under {folder}; run the ingestion first")
    folder_rows = read_month_partitions(spark, folder)
    rows = publishable_rows(folder_rows, salt)
    create_table_if_absent(spark, table, location, rows.schema)
    replace_table_months(rows, table, location)
    published = spark.table(table)
    check = reconcile(folder_rows, published).first()
    if not check["passed"]:
        raise ReconciliationError(f"published table {table} does not match {folder}: {check.asDict()}")
    return published.select(*PUBLISHED_COLUMNS)
