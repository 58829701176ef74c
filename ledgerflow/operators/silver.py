"""The silver layer: typed, deduplicated and classified documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.functions import money, operand, parse_issue_date, parse_reception_time
from ledgerflow.operators.joins import broadcast_if_small

# Column order of the typed documents; the eight rarely used taxes and the
# stamp tax are left out.
SILVER_COLUMNS: tuple[str, ...] = (
    "cufe_cude", "tipo_de_documento", "grupo", "estado", "prefijo", "folio",
    "fecha_emision", "fecha_recepcion", "periodo",
    "divisa", "forma_de_pago", "medio_de_pago",
    "nit_emisor", "nombre_emisor", "nit_receptor", "nombre_receptor",
) + preset.SILVER_AMOUNTS + (preset.SOURCE_FILE, preset.LOAD_TIME)

CLASSIFIED_COLUMNS: tuple[str, ...] = SILVER_COLUMNS + (
    "categoria", "signo", "base_sin_iva", "base_neta", "iva_neto", "nit_tercero", "nombre_tercero",
)


def type_documents(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the issue date and reception time and turn the kept amounts into decimals.

    Text is neither trimmed nor folded.  A reception time in any other layout
    becomes null; the issue date was already validated when the line loaded.
    Columns named in ``keep`` are carried through unchanged.
    """
    typed = {
        "fecha_emision": parse_issue_date(F.col("fecha_emision")),
        "fecha_recepcion": parse_reception_time(F.col("fecha_recepcion")),
    }
    typed.update({c: money(F.col(c)) for c in preset.SILVER_AMOUNTS})
    return bronze.select(*[typed.get(c, F.col(c)).alias(c) for c in SILVER_COLUMNS], *keep)


def keep_latest(bronze: DataFrame, key: str | list[str] = "cufe_cude", load_time: str = preset.LOAD_TIME) -> DataFrame:
    """One row per document id: the one from the latest load.

    Ties between differing rows of the same load go to the row greatest in
    the remaining columns, in table order, null lowest, so the winner never
    depends on input order.  All null ids form one group.  Spark plans the
    first-row filter as a window group limit on both sides of the shuffle:
    each map task keeps one row per id before anything is exchanged, so a
    document repeated in thousands of files, or a hot null id, reaches the
    shuffle as one row per task.
    """
    columns = bronze.columns
    order = [F.col(load_time).desc()] + [F.col(c).desc_nulls_last() for c in columns if c != load_time]
    newest_first = Window.partitionBy(key).orderBy(*order)
    ranked = bronze.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def silver_documents(bronze: DataFrame) -> DataFrame:
    """Typed documents, one per id, each the most recently loaded version."""
    return type_documents(keep_latest(bronze))


def classify_documents(silver: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach category and sign by direction and type; unmatched rows keep null ones.

    The lookup is joined as it is: a repeated (direction, type) pair would
    repeat documents, which the lookup-key check reports.
    """
    rules = broadcast_if_small(categories.select("grupo", "tipo_de_documento", "categoria", "signo"))
    return silver.join(rules, ["grupo", "tipo_de_documento"], "left")


def add_net_amounts(classified: DataFrame) -> DataFrame:
    """Base without VAT, signed base and signed VAT, all exact at scale 9.

    Only VAT is subtracted; other taxes and withholdings do not change the
    base.  Any null operand gives a null amount.
    """
    sign = F.col("signo").cast("decimal(3,0)")
    base = operand(F.col("total")) - operand(F.col("iva"))
    return classified.withColumns({
        "base_sin_iva": money(base),
        "base_neta": money(sign * base),
        "iva_neto": money(sign * operand(F.col("iva"))),
    })


def resolve_counterparty(df: DataFrame) -> DataFrame:
    """The other party: the recipient of issued documents, otherwise (null direction too) the issuer."""
    issued = F.col("grupo") == preset.ISSUED
    return df.withColumns({
        "nit_tercero": F.when(issued, F.col("nit_receptor")).otherwise(F.col("nit_emisor")),
        "nombre_tercero": F.when(issued, F.col("nombre_receptor")).otherwise(F.col("nombre_emisor")),
    })


def silver_classified(silver: DataFrame, categories: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver documents with category, sign, net amounts and counterparty (``keep`` columns carried)."""
    classified = resolve_counterparty(add_net_amounts(classify_documents(silver, categories)))
    return classified.select(*CLASSIFIED_COLUMNS, *keep)


def check_lookup_key(categories: DataFrame) -> DataFrame:
    """(direction, type) pairs that occur more than once in the category lookup."""
    return (
        categories.groupBy("grupo", "tipo_de_documento")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


# The same results as DuckDB SQL -----------------------------------------------------------

def _latest_sql() -> str:
    from ledgerflow.operators.bronze import BRONZE_COLUMNS, BRONZE_HISTORY_SQL

    others = ", ".join(f"{c} DESC NULLS LAST" for c in BRONZE_COLUMNS if c != preset.LOAD_TIME)
    return f"""
SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cufe_cude ORDER BY {preset.LOAD_TIME} DESC, {others}) AS _rn
    FROM ({BRONZE_HISTORY_SQL})
) WHERE _rn = 1
"""


def _typed_sql(source: str) -> str:
    from ledgerflow.operators.contract import STRICT_ISSUE_DATE_SQL

    reception = (
        "CASE WHEN regexp_full_match(fecha_recepcion, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
        "THEN try_strptime(fecha_recepcion, '%Y-%m-%dT%H:%M:%S') END"
    )
    typed = {
        "fecha_emision": STRICT_ISSUE_DATE_SQL.format(c="fecha_emision"),
        "fecha_recepcion": reception,
    }
    typed.update({c: f"CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 9))" for c in preset.SILVER_AMOUNTS})
    columns = ", ".join(f"{typed.get(c, c)} AS {c}" for c in SILVER_COLUMNS)
    return f"SELECT {columns} FROM ({source})"


KEEP_LATEST_SQL = _latest_sql()


def _type_documents_sql() -> str:
    from ledgerflow.operators.bronze import BRONZE_HISTORY_SQL

    return _typed_sql(BRONZE_HISTORY_SQL)


TYPE_DOCUMENTS_SQL = _type_documents_sql()
SILVER_DOCUMENTS_SQL = _typed_sql(KEEP_LATEST_SQL)

CHECK_LOOKUP_KEY_SQL = """
SELECT grupo, tipo_de_documento, count(*) AS n FROM categoria_documento
GROUP BY grupo, tipo_de_documento HAVING count(*) > 1
"""
