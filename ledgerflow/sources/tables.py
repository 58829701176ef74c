"""The parsed export and its lookups as DataFrames with declared schemas.

An export is two tables: ``invoice_workbooks`` (one row per uploaded
spreadsheet, with its header row) and ``einvoice_rows`` (one row per
spreadsheet line, its 32 columns already named in snake case).  Three small
lookups map document types to categories and codes to labels.  Nothing is
inferred: every column is read with the type the pipeline expects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import preset


@dataclass(frozen=True)
class ExportTables:
    """All inputs of the pipeline."""

    rows: DataFrame
    workbooks: DataFrame
    categories: DataFrame
    labels: DataFrame
    payment_terms: DataFrame


TABLE_SCHEMAS = {
    "einvoice_rows": preset.EXPORT_ROW_SCHEMA,
    "invoice_workbooks": preset.WORKBOOK_SCHEMA,
    "categoria_documento": preset.DOCUMENT_CATEGORY_SCHEMA,
    "categoria_etiqueta": preset.CATEGORY_LABEL_SCHEMA,
    "forma_pago": preset.PAYMENT_TERMS_SCHEMA,
    "payment_status": preset.PAYMENT_STATUS_SCHEMA,
}

# The tables that the models are made of.
MODEL_TABLES = tuple(name for name in TABLE_SCHEMAS if name != "payment_status")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_export_tables(spark: SparkSession, folder: str) -> ExportTables:
    """The five input tables of one export folder."""
    return ExportTables(
        rows=read_table(spark, folder, "einvoice_rows"),
        workbooks=read_table(spark, folder, "invoice_workbooks"),
        categories=read_table(spark, folder, "categoria_documento"),
        labels=read_table(spark, folder, "categoria_etiqueta"),
        payment_terms=read_table(spark, folder, "forma_pago"),
    )
