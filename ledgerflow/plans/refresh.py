"""End-to-end refresh: landing folder, bronze table, silver and gold tables, data checks.

Each step writes its outputs under one target folder and then records a
completion marker.  Running the refresh again skips every step whose marker
matches the same input folder and code version, so a run stopped half way
restarts from the first unfinished step, and a finished run returns the same
tables.  A failed ingestion or reconciliation raises and stops the run; data
checks that fail are written to a table and reported, not raised.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import __version__, preset
from ledgerflow.operators import checks, dimensions, facts, silver, storage
from ledgerflow.operators.bronze import bronze_history
from ledgerflow.session import COMPRESSION, id_salt, storage_root
from ledgerflow.sources.tables import MODEL_TABLES, ExportTables, read_export_tables

log = logging.getLogger(__name__)

STEPS: tuple[str, ...] = ("ingest", "publish", "silver", "gold", "reports", "checks")
GOLD_TABLES: tuple[str, ...] = ("dim_fecha", "dim_tercero", "dim_categoria", "fct_documentos", "fct_nomina_mensual")
REPORT_TABLES: tuple[str, ...] = ("rpt_documentos", "rpt_balance_mensual")


class StepLog:
    """Completion markers of the refresh steps: small text files beside their outputs.

    Markers are written and read through the Hadoop file system of the
    target folder, so checking a step costs no Spark job.
    """

    def __init__(self, spark: SparkSession, target: str, fingerprint: str):
        self.spark = spark
        self.target = target
        self.fingerprint = fingerprint

    def _marker(self, step: str) -> str:
        return f"{self.target}/_steps/{step}"

    def _file_system(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def done(self, step: str) -> bool:
        path, fs = self._file_system(self._marker(step))
        if not fs.exists(path):
            return False
        stream = fs.open(path)
        try:
            recorded = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return recorded == self.fingerprint

    def mark(self, step: str) -> None:
        path, fs = self._file_system(self._marker(step))
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(self.fingerprint.encode("utf-8")))
        finally:
            stream.close()


def _write(df: DataFrame, location: str) -> DataFrame:
    df.write.mode("overwrite").parquet(location, compression=COMPRESSION)
    return df.sparkSession.read.parquet(location)


def _read(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A written model; silver is also registered as a session view, gold and the rest as external tables."""
    df = spark.read.parquet(f"{target}/{name}")
    if name.startswith("slv_"):
        df.createOrReplaceTempView(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")  # an external table: its files stay
        spark.catalog.createTable(name, path=f"{target}/{name}", source="parquet")
    return df


def refresh_all_models(
    spark: SparkSession, tables: ExportTables, target: str, fingerprint: str, salt: str = preset.DEFAULT_SALT
) -> DataFrame:
    """Run every step in dependency order and return the monthly balance."""
    steps = StepLog(spark, target, fingerprint)
    landing = f"{target}/landing"
    bronze_table = "facturacion_dian_" + hashlib.sha1(target.encode()).hexdigest()[:10]

    if not steps.done("ingest"):
        storage.ingest_exports(tables.rows, tables.workbooks, landing)
        steps.mark("ingest")
    if not steps.done("publish"):
        storage.publish_bronze(spark, landing, bronze_table, f"{target}/bronze", salt)
        steps.mark("publish")
    if not steps.done("silver"):
        # Silver reads the full load history, not the month-replaced table,
        # which loses documents whenever exports overlap.
        history = bronze_history(tables.rows, tables.workbooks, salt)
        documents = _write(silver.silver_documents(history), f"{target}/slv_documentos")
        _write(silver.silver_classified(documents, tables.categories), f"{target}/slv_documentos_clasificados")
        steps.mark("silver")
    classified = _read(spark, target, "slv_documentos_clasificados")
    if not steps.done("gold"):
        _write(dimensions.dim_date(classified), f"{target}/dim_fecha")
        _write(dimensions.dim_counterparty(classified), f"{target}/dim_tercero")
        _write(dimensions.dim_category(tables.labels), f"{target}/dim_categoria")
        _write(facts.fact_documents(classified), f"{target}/fct_documentos")
        _write(facts.fact_payroll_monthly(classified), f"{target}/fct_nomina_mensual")
        steps.mark("gold")
    gold = {name: _read(spark, target, name) for name in GOLD_TABLES}
    if not steps.done("reports"):
        _write(
            facts.report_documents(
                gold["fct_documentos"], gold["dim_fecha"], gold["dim_categoria"], gold["dim_tercero"], tables.payment_terms
            ),
            f"{target}/rpt_documentos",
        )
        _write(
            facts.report_monthly_balance(gold["fct_documentos"], gold["fct_nomina_mensual"], gold["dim_fecha"]),
            f"{target}/rpt_balance_mensual",
        )
        steps.mark("reports")
    if not steps.done("checks"):
        models = {
            "slv_documentos": _read(spark, target, "slv_documentos"),
            "slv_documentos_clasificados": classified,
            **gold,
            **{name: _read(spark, target, name) for name in REPORT_TABLES},
            "categoria_documento": tables.categories,
            "categoria_etiqueta": tables.labels,
            "forma_pago": tables.payment_terms,
        }
        results = _write(checks.run_checks(models), f"{target}/checks")
        failing = results.filter(F.col("failures") > 0).collect()
        for row in failing:
            log.warning("data check %s on %s.%s fails on %d rows", row["check"], row["model"], row["column_name"], row["failures"])
        steps.mark("checks")
    _read(spark, target, "checks")
    _read(spark, target, "rpt_documentos")
    return _read(spark, target, "rpt_balance_mensual")


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the input files' names, sizes and modification times, and of the code version.

    Only file metadata is listed; a table rewritten in place changes the
    digest, so a later refresh reruns every step instead of reusing them.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in MODEL_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append(f"{name}:absent")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    digest = hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:24]
    return f"{__version__}|{digest}"


def refresh_all_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every model of the export in ``tables_dir`` and return the monthly balance.

    The target folder is derived from the input folder, so calling the job
    again in the same session resumes or reuses that run; steps are reused
    only while the input files are unchanged.
    """
    key = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    target = f"{storage_root(spark)}/ledgerflow/refresh-{key}"
    salt = id_salt(spark)
    # Another salt gives other ids, so it must not reuse steps.
    fingerprint = f"{input_fingerprint(spark, tables_dir)}|{hashlib.sha256(salt.encode()).hexdigest()[:12]}"
    return refresh_all_models(spark, read_export_tables(spark, tables_dir), target, fingerprint, salt)
