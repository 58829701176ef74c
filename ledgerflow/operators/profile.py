"""Data-quality profile of the raw export.

Each section of the profile is its own DataFrame; ``quality_report`` stacks
them into one metrics table.  The profile reads the export as delivered,
before any check, so it shows exactly what ingestion would reject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import preset
from ledgerflow.functions import month_start, parse_issue_date
from ledgerflow.operators.quantiles import approx_quantiles, exact_quantiles
from ledgerflow.session import fresh_folder

OUTLIER_COLUMNS: tuple[str, ...] = (
    "cufe_cude", "tipo_de_documento", "grupo", "fecha_emision", "nombre_emisor", "nombre_receptor", "total",
)

# Sections of the report, in order.
SECTIONS: tuple[str, ...] = ("forma", "unicidad", "nulos", "tipos", "grupos", "prefijo_nulo", "fechas", "meses", "atipicos", "atipicos_mayores", "totales_cero")

FENCE_SCHEMA = T.StructType([
    T.StructField("q1", T.DoubleType()),
    T.StructField("q3", T.DoubleType()),
    T.StructField("umbral", T.DoubleType()),
])


def export_lines(rows: DataFrame) -> DataFrame:
    """The 32 export columns of every line, repeats kept."""
    return rows.select(*preset.EXPORT_COLUMNS)


def profile_shape(lines: DataFrame) -> DataFrame:
    """Number of lines and of columns."""
    return lines.agg(F.count(F.lit(1)).alias("filas")).withColumn("columnas", F.lit(len(lines.columns)).cast("long"))


def profile_duplicates(lines: DataFrame) -> DataFrame:
    """Surplus lines on the document id and on prefix plus folio; nulls count as equal values."""
    return lines.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct("cufe_cude"))).alias("dup_cufe"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("prefijo", "folio"))).alias("dup_prefijo_folio"),
    )


def profile_nulls(lines: DataFrame) -> DataFrame:
    """Columns holding nulls, with the null count and its share of lines, in one pass."""
    columns = lines.columns
    counts = lines.agg(F.count(F.lit(1)).alias("_filas"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot("_filas", columns, "column_name", "nulos")
    return long.filter(F.col("nulos") > 0).select(
        "column_name", "nulos", (F.col("nulos") / F.col("_filas")).alias("share")
    )


def profile_by_type(lines: DataFrame) -> DataFrame:
    """Lines with a total, and their sum, per document type."""
    return lines.filter(F.col("tipo_de_documento").isNotNull()).groupBy("tipo_de_documento").agg(
        F.count("total").alias("filas"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
    )


def profile_value_counts(lines: DataFrame, column: str = "grupo") -> DataFrame:
    """Lines per non-null value of a column (issued against received by default)."""
    return lines.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def profile_null_breakdown(lines: DataFrame, column: str = "prefijo", by: str = "tipo_de_documento") -> DataFrame:
    """Which values of ``by`` the lines with a null ``column`` have, and how often."""
    return (
        lines.filter(F.col(column).isNull() & F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def profile_date_range(lines: DataFrame) -> DataFrame:
    """Earliest and latest issue date and the number of lines whose date does not parse."""
    day = parse_issue_date(F.col("fecha_emision"))
    return lines.agg(
        F.min(day).alias("min_fecha"),
        F.max(day).alias("max_fecha"),
        F.count_if(day.isNull()).alias("no_interpretables"),
    )


def profile_by_month(lines: DataFrame) -> DataFrame:
    """Lines per issue month; unparseable dates are left out."""
    month = month_start(parse_issue_date(F.col("fecha_emision")))
    return lines.select(month.alias("periodo")).filter(F.col("periodo").isNotNull()).groupBy("periodo").agg(
        F.count(F.lit(1)).alias("n")
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Totals of invoices in both directions: the population of the outlier rule."""
    return lines.filter(F.col("tipo_de_documento") == preset.INVOICE_TYPE).select("total")


def _fence_row(spark: SparkSession, q1: float | None, q3: float | None, multiplier: float) -> DataFrame:
    fence = None if q1 is None or q3 is None else q3 + multiplier * (q3 - q1)
    return spark.createDataFrame([(q1, q3, fence)], FENCE_SCHEMA)


def iqr_fence(lines: DataFrame, multiplier: float = preset.OUTLIER_IQR_MULTIPLIER) -> DataFrame:
    """Outlier threshold: third quartile plus ``multiplier`` interquartile ranges of invoice totals.

    The quartiles are exact (linear interpolation) and computed without
    gathering the totals in one task.
    """
    q1, q3 = exact_quantiles(invoice_totals(lines), "total", [0.25, 0.75])
    return _fence_row(lines.sparkSession, q1, q3, multiplier)


def iqr_fence_approx(lines: DataFrame, multiplier: float = preset.OUTLIER_IQR_MULTIPLIER, accuracy: int = 10_000) -> DataFrame:
    """Outlier threshold from approximate quartiles (rank error at most n / accuracy), one pass."""
    q = approx_quantiles(invoice_totals(lines), "total", [0.25, 0.75], accuracy)
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(
        q1.alias("q1"), q3.alias("q3"), (q3 + F.lit(multiplier) * (q3 - q1)).alias("umbral")
    )


def profile_outliers(lines: DataFrame, fence: DataFrame | None = None) -> DataFrame:
    """Lines of any type whose total lies strictly above the invoice fence; nothing is removed."""
    fence = fence if fence is not None else iqr_fence(lines)
    return lines.filter(F.col("total") > fence.select("umbral").scalar()).select(*OUTLIER_COLUMNS)


def top_outliers(lines: DataFrame, fence: DataFrame | None = None, shown: int = preset.OUTLIERS_SHOWN) -> DataFrame:
    """The largest lines above the fence, ranked; a distributed top-k, not a full sort."""
    order = [F.col("total").desc(), F.col("cufe_cude").asc_nulls_first()] + [
        F.col(c).asc() for c in OUTLIER_COLUMNS if c not in ("total", "cufe_cude")
    ]
    best = profile_outliers(lines, fence).orderBy(*order).limit(shown)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), *OUTLIER_COLUMNS)


def profile_zero_totals(lines: DataFrame) -> DataFrame:
    """Lines with a zero total outside tax-authority events (a null type is not an event)."""
    event = F.col("tipo_de_documento").eqNullSafe(preset.EVENT_TYPE)
    return lines.agg(F.count_if((F.col("total") == 0) & ~event).alias("n"))


def _summary(lines: DataFrame) -> DataFrame:
    """Counters per type, direction and issue month: a few thousand rows that most sections add up."""
    day = parse_issue_date(F.col("fecha_emision"))
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_nulos_{c}") for c in preset.EXPORT_COLUMNS]
    return lines.groupBy("tipo_de_documento", "grupo", month_start(day).alias("periodo")).agg(
        F.count(F.lit(1)).alias("filas"), F.count("total").alias("con_total"), F.sum("total").alias("total"),
        F.count_if(F.col("total") == 0).alias("en_cero"), F.min(day).alias("min_fecha"), F.max(day).alias("max_fecha"), *nulls,
    )


def _metrics(df: DataFrame, sections: dict[str, dict[str, str | Column]], key: str | None = None, order: Column | None = None) -> DataFrame:
    """The metrics of some sections as rows; each row of ``df`` is computed once, whatever its number of metrics."""
    row = [
        F.struct(F.lit(SECTIONS.index(section)).alias("_seccion"), F.lit(section).alias("seccion"), F.lit(name).alias("metrica"), (F.col(value) if isinstance(value, str) else value).cast("string").alias("valor"))
        for section, metrics in sections.items()
        for name, value in metrics.items()
    ]
    order = (order if order is not None else F.lit(0)).cast("double").alias("_orden")
    return df.select((F.col(key) if key else F.lit(None)).cast("string").alias("clave"), order, F.inline(F.array(*row)))


def quality_report(rows: DataFrame) -> DataFrame:
    """The whole profile as one long metrics table: section, metric, key, value (as text).

    Sections keep the profile's order; within a section, groups come by
    descending count, months ascending and outliers by rank.  The export is
    read three times, each time for other columns: for the counters of all
    groups, for the keys and totals that duplicates and quartiles need, and for
    the outliers once their fence is known.  The report is small (bounded by the
    number of types, columns and months), so the final ordering is cheap.
    """
    lines, spark = export_lines(rows), rows.sparkSession
    folder = fresh_folder(spark, "profile")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    summary = kept(_summary(lines), "summary")
    keyed = kept(lines.select("cufe_cude", "prefijo", "folio", "tipo_de_documento", "total"), "keys")
    fence = iqr_fence(keyed)
    outliers = kept(profile_outliers(lines, fence), "outliers")

    filas, typed = F.sum("filas").alias("n"), summary.filter(F.col("tipo_de_documento").isNotNull())
    nulls = summary.agg(F.sum("filas").alias("_filas"), *[F.sum(f"_nulos_{c}").alias(c) for c in preset.EXPORT_COLUMNS])
    nulls = nulls.unpivot("_filas", list(preset.EXPORT_COLUMNS), "column_name", "nulos").filter(F.col("nulos") > 0)
    types = typed.groupBy("tipo_de_documento").agg(
        F.sum("con_total").alias("filas"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"), F.sum("_nulos_prefijo").alias("n")
    )
    shape = summary.agg(
        F.coalesce(F.sum("filas"), F.lit(0)).alias("filas"), F.min("min_fecha").alias("min_fecha"), F.max("max_fecha").alias("max_fecha"),
        F.coalesce(F.sum(F.when(F.col("periodo").isNull(), F.col("filas"))), F.lit(0)).alias("no_interpretables"),
        F.coalesce(F.sum(F.when(~F.col("tipo_de_documento").eqNullSafe(preset.EVENT_TYPE), F.col("en_cero"))), F.lit(0)).alias("en_cero"),
    )
    by_count = -F.col("n")
    sections = [
        _metrics(shape, {
            "forma": {"filas": "filas", "columnas": F.lit(len(lines.columns))},
            "fechas": {"min_fecha": "min_fecha", "max_fecha": "max_fecha", "no_interpretables": "no_interpretables"},
            "totales_cero": {"n": "en_cero"},
        }),
        _metrics(profile_duplicates(keyed), {"unicidad": {"dup_cufe": "dup_cufe", "dup_prefijo_folio": "dup_prefijo_folio"}}),
        _metrics(nulls, {"nulos": {"nulos": "nulos", "share": F.col("nulos") / F.col("_filas")}}, "column_name", -F.col("nulos")),
        _metrics(types, {"tipos": {"filas": "filas", "total": "total"}}, "tipo_de_documento", -F.col("filas")),
        _metrics(types.filter(F.col("n") > 0), {"prefijo_nulo": {"n": "n"}}, "tipo_de_documento", by_count),
        _metrics(summary.filter(F.col("grupo").isNotNull()).groupBy("grupo").agg(filas), {"grupos": {"n": "n"}}, "grupo", by_count),
        _metrics(summary.filter(F.col("periodo").isNotNull()).groupBy("periodo").agg(filas), {"meses": {"n": "n"}}, "periodo", F.unix_date("periodo")),
        _metrics(fence, {"atipicos": {"q1": "q1", "q3": "q3", "umbral": "umbral"}}),
        _metrics(outliers.agg(F.count(F.lit(1)).alias("n")), {"atipicos": {"por_encima": "n"}}, order=F.lit(1)),
        _metrics(top_outliers(outliers, fence), {"atipicos_mayores": {c: c for c in OUTLIER_COLUMNS}}, "rank", F.col("rank")),
    ]
    report = reduce(DataFrame.union, sections).orderBy("_seccion", "_orden", "clave", "metrica")
    return report.select("seccion", "metrica", "clave", "valor")


# The same results as DuckDB SQL -----------------------------------------------------------

def _profile_sql() -> dict[str, str]:
    from ledgerflow.operators.contract import STRICT_ISSUE_DATE_SQL

    day = STRICT_ISSUE_DATE_SQL.format(c="fecha_emision")
    nulls = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulos, count(*) AS n FROM einvoice_rows"
        for c in preset.EXPORT_COLUMNS
    )
    fence = f"""
SELECT q[1] AS q1, q[2] AS q3, q[2] + {preset.OUTLIER_IQR_MULTIPLIER} * (q[2] - q[1]) AS umbral FROM (
    SELECT quantile_cont(CAST(total AS DOUBLE), [0.25, 0.75]) AS q FROM einvoice_rows
    WHERE tipo_de_documento = 'Factura electrónica' AND total IS NOT NULL)"""
    outliers = f"""
SELECT cufe_cude, tipo_de_documento, grupo, fecha_emision, nombre_emisor, nombre_receptor, total
FROM einvoice_rows, ({fence}) f WHERE total > f.umbral"""
    return {
        "profile_shape": f"SELECT count(*) AS filas, {len(preset.EXPORT_COLUMNS)}::BIGINT AS columnas FROM einvoice_rows",
        "profile_duplicates": """
SELECT count(*) - count(DISTINCT struct_pack(c := cufe_cude)) AS dup_cufe,
       count(*) - count(DISTINCT struct_pack(p := prefijo, f := folio)) AS dup_prefijo_folio FROM einvoice_rows""",
        "profile_nulls": f"SELECT column_name, nulos, nulos / n AS share FROM ({nulls}) WHERE nulos > 0",
        "profile_by_type": """
SELECT tipo_de_documento, count(total) AS filas, coalesce(sum(total), 0) AS total FROM einvoice_rows
WHERE tipo_de_documento IS NOT NULL GROUP BY 1""",
        "profile_value_counts": "SELECT grupo, count(*) AS n FROM einvoice_rows WHERE grupo IS NOT NULL GROUP BY 1",
        "profile_null_breakdown": """
SELECT tipo_de_documento, count(*) AS n FROM einvoice_rows
WHERE prefijo IS NULL AND tipo_de_documento IS NOT NULL GROUP BY 1""",
        "profile_date_range": f"""
SELECT min({day}) AS min_fecha, max({day}) AS max_fecha, count(*) FILTER (WHERE {day} IS NULL) AS no_interpretables
FROM einvoice_rows""",
        "profile_by_month": f"""
SELECT CAST(date_trunc('month', {day}) AS DATE) AS periodo, count(*) AS n FROM einvoice_rows
WHERE {day} IS NOT NULL GROUP BY 1""",
        "iqr_fence": fence,
        "profile_outliers": outliers,
        "top_outliers": f"""
SELECT row_number() OVER (ORDER BY total DESC, cufe_cude ASC NULLS FIRST, tipo_de_documento ASC NULLS FIRST,
       grupo ASC NULLS FIRST, fecha_emision ASC NULLS FIRST, nombre_emisor ASC NULLS FIRST, nombre_receptor ASC NULLS FIRST) AS rank, *
FROM ({outliers}) ORDER BY rank LIMIT {preset.OUTLIERS_SHOWN}""",
        "profile_zero_totals": """
SELECT count(*) AS n FROM einvoice_rows
WHERE total = 0 AND tipo_de_documento IS DISTINCT FROM 'Application response'""",
    }


PROFILE_SQL = _profile_sql()
