"""Checks an export must pass before any of its lines is loaded.

A workbook is accepted when its header row holds exactly the 32 contract
names (order free; case, accents and spaces count) and every one of its lines
has an issue date that parses strictly.  A rejected workbook loads nothing,
so one malformed file cannot put half a month into the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.functions import normalized_header, parse_issue_date
from ledgerflow.operators.joins import broadcast_if_small


def _contract_array(contract: tuple[str, ...]):
    return F.array(*[F.lit(name) for name in contract])


def check_contract(workbooks: DataFrame, contract: tuple[str, ...] = preset.EXPORT_HEADERS) -> DataFrame:
    """Per workbook, the contract names its header lacks and the entries it adds.

    Both lists hold distinct names sorted by code point and are empty when
    there is nothing to report; ``accepted`` is true exactly when both are.
    """
    expected = _contract_array(contract)
    missing = F.array_sort(F.array_except(expected, F.col("header")))
    extra = F.array_sort(F.array_except(F.col("header"), expected))
    return workbooks.select(
        "workbook_id",
        "file_name",
        missing.alias("missing"),
        extra.alias("extra"),
    ).withColumn("accepted", F.coalesce((F.size("missing") == 0) & (F.size("extra") == 0), F.lit(False)))


def normalize_columns(workbooks: DataFrame) -> DataFrame:
    """Every header spelling seen in the workbooks with its snake-case column name.

    ``workbooks`` counts the files holding the spelling; ``collides`` flags a
    spelling that shares its column name with a different spelling in the same
    header, which would make the renamed table ambiguous.  Folding runs once
    per distinct spelling, not once per workbook.
    """
    entries = workbooks.select("workbook_id", F.explode(F.array_distinct("header")).alias("header_name"))
    spellings = entries.select("header_name").distinct()
    folded = spellings.withColumn("normalized", normalized_header(F.col("header_name")))
    per_header = entries.join(folded, "header_name", "left")
    same_name = Window.partitionBy("workbook_id", "normalized")
    flagged = per_header.withColumn("_spellings", F.size(F.collect_set("header_name").over(same_name)))
    return flagged.groupBy("header_name").agg(
        F.max("normalized").alias("normalized"),
        F.count_distinct("workbook_id").alias("workbooks"),
        F.coalesce(F.bool_or(F.col("_spellings") > 1), F.lit(False)).alias("collides"),
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case form; refuse names that would collide.

    Renaming touches only the schema, so it costs nothing per row.
    """
    from ledgerflow.functions import fold_header

    names = [fold_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both become {name!r}")
        seen[name] = original
    return df.toDF(*names)


def issue_date_validation(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Lines whose issue date is null, malformed or not a real day, with their file."""
    bad = rows.filter(parse_issue_date(F.col("fecha_emision")).isNull()).select(
        "workbook_id", "cufe_cude", "fecha_emision"
    )
    files = broadcast_if_small(workbooks.select("workbook_id", "file_name"))
    return bad.join(files, "workbook_id", "left").select("workbook_id", "file_name", "cufe_cude", "fecha_emision")


def lines_per_workbook(rows: DataFrame) -> DataFrame:
    """Line count and unparseable-issue-date count of each workbook (map-side combined)."""
    return rows.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(parse_issue_date(F.col("fecha_emision")).isNull()).alias("fechas_invalidas"),
    )


def workbook_load_audit(
    rows: DataFrame, workbooks: DataFrame, contract: tuple[str, ...] = preset.EXPORT_HEADERS
) -> DataFrame:
    """One row per workbook, also empty ones: size, header verdict, bad dates, acceptance."""
    verdict = check_contract(workbooks, contract).select("workbook_id", F.col("accepted").alias("encabezado_ok"))
    counts = lines_per_workbook(rows)
    audit = (
        workbooks.select("workbook_id", "file_name", "exported_at")
        .join(verdict, "workbook_id", "left")
        .join(counts, "workbook_id", "left")
        .select(
            "workbook_id",
            "file_name",
            "exported_at",
            F.coalesce("filas", F.lit(0)).cast("long").alias("filas"),
            F.coalesce("encabezado_ok", F.lit(False)).alias("encabezado_ok"),
            F.coalesce("fechas_invalidas", F.lit(0)).cast("long").alias("fechas_invalidas"),
        )
    )
    return audit.withColumn("aceptado", F.col("encabezado_ok") & (F.col("fechas_invalidas") == 0))


def accepted_workbooks(
    rows: DataFrame, workbooks: DataFrame, contract: tuple[str, ...] = preset.EXPORT_HEADERS
) -> DataFrame:
    """Workbooks whose lines may be loaded, with the metadata the load stamps on them."""
    audit = workbook_load_audit(rows, workbooks, contract).filter("aceptado").select("workbook_id")
    return workbooks.join(audit, "workbook_id", "left_semi").select(
        "workbook_id", "file_name", "exported_at", "period_from"
    )


# The same results as DuckDB SQL, over the tables registered as views under their own names

CONTRACT_LIST_SQL = "[" + ", ".join("'" + h + "'" for h in preset.EXPORT_HEADERS) + "]"

# Strict D-M-YYYY issue date as a DATE, null when it is not a real day.
STRICT_ISSUE_DATE_SQL = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND NOT ends_with({c}, '-0000') "
    "THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END)"
)

CHECK_CONTRACT_SQL = f"""
SELECT workbook_id, file_name,
       list_sort(list_distinct(list_filter({CONTRACT_LIST_SQL}, lambda x: NOT list_contains(header, x)))) AS missing,
       list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains({CONTRACT_LIST_SQL}, x)))) AS extra,
       list_sort(list_distinct(header)) = list_sort({CONTRACT_LIST_SQL}) AS accepted
FROM invoice_workbooks
"""

ISSUE_DATE_VALIDATION_SQL = f"""
SELECT r.workbook_id, w.file_name, r.cufe_cude, r.fecha_emision
FROM einvoice_rows r LEFT JOIN invoice_workbooks w USING (workbook_id)
WHERE {STRICT_ISSUE_DATE_SQL.format(c='r.fecha_emision')} IS NULL
"""

WORKBOOK_LOAD_AUDIT_SQL = f"""
WITH counts AS (
    SELECT workbook_id, count(*) AS filas,
           count(*) FILTER (WHERE {STRICT_ISSUE_DATE_SQL.format(c='fecha_emision')} IS NULL) AS fechas_invalidas
    FROM einvoice_rows GROUP BY workbook_id
)
SELECT w.workbook_id, w.file_name, w.exported_at,
       coalesce(c.filas, 0)::BIGINT AS filas,
       list_sort(list_distinct(w.header)) = list_sort({CONTRACT_LIST_SQL}) AS encabezado_ok,
       coalesce(c.fechas_invalidas, 0)::BIGINT AS fechas_invalidas,
       (list_sort(list_distinct(w.header)) = list_sort({CONTRACT_LIST_SQL})) AND coalesce(c.fechas_invalidas, 0) = 0 AS aceptado
FROM invoice_workbooks w LEFT JOIN counts c USING (workbook_id)
"""
