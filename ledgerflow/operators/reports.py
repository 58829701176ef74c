"""Monthly and per-party reports built on the silver and gold models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.functions import money_sum, month_start, parse_reception_time


def _by_issue_month(df: DataFrame, *keys):
    return df.groupBy(month_start(F.col("fecha_emision")).alias("periodo"), *keys)


def vat_position_monthly(report: DataFrame) -> DataFrame:
    """VAT charged on sales against VAT paid on purchases, per month."""
    monthly = _by_issue_month(report).agg(
        money_sum(F.col("iva_generado")).alias("iva_generado"),
        money_sum(F.col("iva_descontable")).alias("iva_descontable"),
    )
    return monthly.withColumn(
        "saldo", (F.col("iva_generado").cast("decimal(34,9)") - F.col("iva_descontable").cast("decimal(34,9)")).cast("decimal(38,9)")
    )


def sales_by_size_band(facts: DataFrame) -> DataFrame:
    """Sales invoices and their base without VAT per month and size band."""
    banded = facts.filter(F.col("rango_factura") != preset.NOT_APPLICABLE)
    return _by_issue_month(banded, "rango_factura").agg(
        F.count(F.lit(1)).alias("documentos"),
        money_sum(F.col("base_sin_iva")).alias("base"),
    )


def new_customers_monthly(report: DataFrame) -> DataFrame:
    """Distinct new and returning customers per month; one customer may count as both."""
    sales = report.filter(F.col("categoria") == preset.SALES)
    kind = F.col("tipo_cliente_mes")
    return _by_issue_month(sales).agg(
        F.count_distinct(F.when(kind == preset.CUSTOMER_NEW, F.col("nit_tercero"))).alias("nuevos"),
        F.count_distinct(F.when(kind == preset.CUSTOMER_RETURNING, F.col("nit_tercero"))).alias("recurrentes"),
    )


def top_customers_by_sales(report: DataFrame, top: int = 20) -> DataFrame:
    """The customers with the largest net sales over the whole history, ranked.

    The sort is a distributed top-k (each partition keeps its best rows), so
    only ``top`` rows per partition ever reach the final ranking.
    """
    sales = report.filter(F.col("nit_tercero").isNotNull())
    per_party = sales.groupBy(F.col("nit_tercero").alias("nit")).agg(
        F.sum("ventas_netas").cast("decimal(38,9)").alias("ventas"),
        F.max("tercero").alias("tercero"),
        F.bool_or(F.col("categoria") == preset.SALES).alias("_buys"),
    ).filter("_buys")
    best = per_party.orderBy(F.col("ventas").desc_nulls_last(), F.col("nit").asc()).limit(top)
    ranking = Window.orderBy(F.col("ventas").desc_nulls_last(), F.col("nit").asc())
    return best.select(F.row_number().over(ranking).cast("long").alias("rank"), "nit", "tercero", "ventas")


def monthly_category_summary(report: DataFrame) -> DataFrame:
    """Documents and signed base, VAT and total per month and category label, as dashboards chart them."""
    return _by_issue_month(report, "categoria", "categoria_nombre", "tipo_flujo").agg(
        F.count(F.lit(1)).alias("documentos"),
        money_sum(F.col("base_neta")).alias("base_neta"),
        money_sum(F.col("iva_neto")).alias("iva_neto"),
        money_sum(F.col("total_neto")).alias("total_neto"),
    )


def counterparty_monthly_activity(facts: DataFrame) -> DataFrame:
    """Per counterparty and month: documents and signed base of sales, purchases and contractor payments.

    Aggregated map-side by (month, party), so the largest supplier reaches the
    shuffle as one partial row per task and month.
    """
    category = F.col("categoria")

    def by_category(name: str):
        return money_sum(F.when(category == name, F.col("base_neta")))

    return _by_issue_month(facts, F.col("nit_tercero").alias("nit")).agg(
        F.count(F.lit(1)).alias("documentos"),
        by_category(preset.SALES).alias("ventas"),
        by_category(preset.PURCHASES).alias("compras"),
        by_category(preset.CONTRACTORS).alias("prestadores"),
    )


def supplier_concentration(facts: DataFrame) -> DataFrame:
    """Purchases per supplier and month, with the supplier's share of that month's purchases."""
    purchases = facts.filter(F.col("categoria") == preset.PURCHASES)
    per_supplier = _by_issue_month(purchases, F.col("nit_tercero").alias("nit")).agg(
        F.count(F.lit(1)).alias("documentos"),
        money_sum(F.col("base_neta"), zero_when_empty=False).alias("compras"),
    )
    # At most twelve totals a year: broadcast without counting.
    months = per_supplier.groupBy("periodo").agg(F.sum("compras").alias("_mes"))
    joined = per_supplier.join(F.broadcast(months), "periodo", "left")
    share = F.try_divide(F.col("compras").cast("double"), F.col("_mes").cast("double"))
    return joined.select(
        "periodo", "nit", "documentos", "compras",
        F.when(F.col("_mes") != 0, share).alias("participacion"),
    )


def payment_terms_mix(report: DataFrame) -> DataFrame:
    """Documents and signed totals per month and payment-terms label."""
    return _by_issue_month(report, "forma_pago").agg(
        F.count(F.lit(1)).alias("documentos"),
        money_sum(F.col("total_neto")).alias("total_neto"),
    )


def unmapped_document_types(classified: DataFrame) -> DataFrame:
    """(direction, type) pairs the category lookup does not map, with their volume."""
    unmapped = classified.filter(F.col("categoria").isNull())
    return unmapped.groupBy("grupo", "tipo_de_documento").agg(
        F.count(F.lit(1)).alias("documentos"),
        money_sum(F.col("total")).alias("total"),
    )


def withholding_totals_monthly(silver: DataFrame) -> DataFrame:
    """VAT, income-tax and local-tax withholdings per month on deduplicated documents."""
    columns = ("rete_iva", "rete_renta", "rete_ica")
    withheld = F.lit(False)
    for c in columns:
        withheld = withheld | F.coalesce(F.col(c) != 0, F.lit(False))
    return silver.groupBy("periodo").agg(
        F.count_if(withheld).alias("documentos"),
        *[money_sum(F.col(c)).alias(c) for c in columns],
    )


def duplicate_folios(silver: DataFrame) -> DataFrame:
    """Prefix and folio pairs shared by two or more distinct document ids."""
    return (
        silver.groupBy("prefijo", "folio")
        .agg(F.count_distinct("cufe_cude").alias("documentos"))
        .filter(F.col("documentos") >= 2)
    )


def reception_time_quality(latest: DataFrame) -> DataFrame:
    """Per month, latest document versions whose reception time is missing or unreadable."""
    text = F.col("fecha_recepcion")
    return latest.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("documentos"),
        F.count_if(text.isNull()).alias("recepcion_nula"),
        F.count_if(text.isNotNull() & parse_reception_time(text).isNull()).alias("recepcion_invalida"),
    )


def document_corrections(bronze: DataFrame) -> DataFrame:
    """Documents whose status or total changed between loads.

    A version is a distinct (status, total) pair.  The first and last totals
    come from the earliest and the latest load of the document: the smallest,
    respectively greatest, non-null total among that load's rows.
    """
    load = F.col(preset.LOAD_TIME)
    total = F.col("total")
    docs = bronze.filter(F.col("cufe_cude").isNotNull())
    per_doc = docs.groupBy("cufe_cude").agg(
        F.count_distinct(load).alias("cargas"),
        F.count_distinct(F.struct("estado", "total")).alias("versiones"),
        F.min(F.struct(load.alias("t"), total.isNull().alias("missing"), total.alias("v"))).alias("_first"),
        F.max(F.struct(load.alias("t"), total.isNotNull().alias("present"), total.alias("v"))).alias("_last"),
    )
    return per_doc.filter(F.col("versiones") >= 2).select(
        "cufe_cude", "cargas", "versiones",
        F.col("_first.v").alias("total_primero"),
        F.col("_last.v").alias("total_ultimo"),
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per issue month, documents whose first load came in a workbook for a later period.

    ``lines`` are bronze lines with their workbook's ``period_from``.  The
    first load of a document is its row with the smallest load time, then the
    smallest requested period.
    """
    first = lines.filter(F.col("cufe_cude").isNotNull()).groupBy("cufe_cude").agg(
        F.min(F.struct(
            F.col(preset.LOAD_TIME).alias("t"), F.col("period_from").alias("p"), F.col("periodo").alias("m")
        )).alias("_first")
    )
    firsts = first.select(F.col("_first.m").alias("periodo"), F.col("_first.p").alias("period_from"))
    return firsts.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("documentos"),
        F.count_if(month_start(F.col("period_from")) > F.col("periodo")).alias("tardios"),
    )


def month_replacement_losses(bronze: DataFrame, folder: DataFrame) -> DataFrame:
    """Per issue month, lines loaded by accepted workbooks against lines left after month replacement."""
    loaded = bronze.groupBy("periodo").agg(F.count(F.lit(1)).alias("filas_cargadas"))
    folder_month = F.to_date(F.concat_ws("-", F.col("anio"), F.col("mes"), F.lit("01")))
    final = folder.groupBy(folder_month.alias("periodo")).agg(
        F.count(F.lit(1)).alias("filas_finales"),
        F.max(preset.SOURCE_FILE).alias("archivo_final"),
    )
    joined = loaded.join(final, "periodo", "left")
    finales = F.coalesce(F.col("filas_finales"), F.lit(0)).cast("long")
    return joined.select(
        "periodo", "filas_cargadas", finales.alias("filas_finales"),
        (F.col("filas_cargadas") - finales).alias("perdidas"), "archivo_final",
    )


# The same results as DuckDB SQL -----------------------------------------------------------

def _sql():
    from ledgerflow.operators.bronze import BRONZE_HISTORY_SQL, LOADED_LINES_SQL
    from ledgerflow.operators.silver import KEEP_LATEST_SQL, SILVER_DOCUMENTS_SQL

    money_sum = "CAST(coalesce(sum({c}), 0) AS DECIMAL(38, 9))"
    return {
        "withholding_totals_monthly": f"""
SELECT periodo,
       count(*) FILTER (WHERE coalesce(rete_iva <> 0, false) OR coalesce(rete_renta <> 0, false) OR coalesce(rete_ica <> 0, false)) AS documentos,
       {money_sum.format(c='rete_iva')} AS rete_iva, {money_sum.format(c='rete_renta')} AS rete_renta,
       {money_sum.format(c='rete_ica')} AS rete_ica
FROM ({SILVER_DOCUMENTS_SQL}) GROUP BY periodo""",
        "duplicate_folios": f"""
SELECT prefijo, folio, count(DISTINCT cufe_cude) AS documentos FROM ({SILVER_DOCUMENTS_SQL})
GROUP BY prefijo, folio HAVING count(DISTINCT cufe_cude) >= 2""",
        "reception_time_quality": f"""
SELECT periodo, count(*) AS documentos, count(*) FILTER (WHERE fecha_recepcion IS NULL) AS recepcion_nula,
       count(*) FILTER (WHERE fecha_recepcion IS NOT NULL AND NOT (
           regexp_full_match(fecha_recepcion, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           AND try_strptime(fecha_recepcion, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)) AS recepcion_invalida
FROM ({KEEP_LATEST_SQL}) GROUP BY periodo""",
        "document_corrections": f"""
WITH b AS (SELECT * FROM ({BRONZE_HISTORY_SQL}) WHERE cufe_cude IS NOT NULL),
     agg AS (SELECT cufe_cude, count(DISTINCT _fecha_carga) AS cargas, count(DISTINCT (estado, total)) AS versiones,
                    min(_fecha_carga) AS t0, max(_fecha_carga) AS t1 FROM b GROUP BY cufe_cude)
SELECT a.cufe_cude, a.cargas, a.versiones,
       (SELECT min(total) FROM b WHERE b.cufe_cude = a.cufe_cude AND b._fecha_carga = a.t0) AS total_primero,
       (SELECT max(total) FROM b WHERE b.cufe_cude = a.cufe_cude AND b._fecha_carga = a.t1) AS total_ultimo
FROM agg a WHERE a.versiones >= 2""",
        "late_arrivals": f"""
WITH f AS (SELECT cufe_cude, arg_min(struct_pack(p := periodo, w := _period_from), struct_pack(t := _fecha_carga, p := _period_from, m := periodo)) AS first
           FROM ({LOADED_LINES_SQL}) WHERE cufe_cude IS NOT NULL GROUP BY cufe_cude)
SELECT first.p AS periodo, count(*) AS documentos,
       count(*) FILTER (WHERE CAST(date_trunc('month', first.w) AS DATE) > first.p) AS tardios
FROM f GROUP BY 1""",
    }


REPORT_SQL = _sql()
WITHHOLDING_TOTALS_MONTHLY_SQL = REPORT_SQL["withholding_totals_monthly"]
DUPLICATE_FOLIOS_SQL = REPORT_SQL["duplicate_folios"]
RECEPTION_TIME_QUALITY_SQL = REPORT_SQL["reception_time_quality"]
DOCUMENT_CORRECTIONS_SQL = REPORT_SQL["document_corrections"]
LATE_ARRIVALS_SQL = REPORT_SQL["late_arrivals"]
