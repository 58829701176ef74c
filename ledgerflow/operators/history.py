"""What was known at any past load: document versions over time, and the days no export covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.functions import parse_issue_date
from ledgerflow.operators.contract import workbook_load_audit
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.silver import keep_latest


def document_history(bronze: DataFrame) -> DataFrame:
    """Every version of each document with the load times between which it held.

    A load that brings a document unchanged makes no version; one that brings
    back an earlier state does.  ``valido_hasta`` is null for the version that
    holds now.  Lines without a document id have no history.
    """
    content = [name for name in preset.EXPORT_COLUMNS if name != "cufe_cude"]
    states = keep_latest(bronze.filter(F.col("cufe_cude").isNotNull()), ["cufe_cude", preset.LOAD_TIME])
    by_load = Window.partitionBy("cufe_cude").orderBy(preset.LOAD_TIME)
    state = F.struct(*content)
    compared = states.select("cufe_cude", preset.LOAD_TIME, *content, F.lag(state).over(by_load).eqNullSafe(state).alias("_igual"))
    return compared.filter(~F.col("_igual")).select(
        "cufe_cude",
        F.row_number().over(by_load).cast("long").alias("version"),
        F.col(preset.LOAD_TIME).alias("valido_desde"),
        F.lead(preset.LOAD_TIME).over(by_load).alias("valido_hasta"),
        *content,
    )


def export_coverage_gaps(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Runs of days that no accepted workbook covers, with the rejected ones to mend and the documents missing until then.

    Looks at the days between the first and the last that any workbook covers.
    A document counts as missing if it is dated in the run and stands in
    rejected workbooks only.
    """
    verdicts = workbooks.join(workbook_load_audit(rows, workbooks).select("workbook_id", "aceptado"), "workbook_id")
    covering = verdicts.filter("period_from <= period_to")
    days = covering.select("workbook_id", "aceptado", F.explode(F.sequence(F.to_date("period_from"), F.to_date("period_to"))).alias("dia"))
    outside = covering.agg(F.array(F.date_sub(F.min(F.to_date("period_from")), 1), F.date_add(F.max(F.to_date("period_to")), 1)).alias("dias"))
    # One row per calendar day at most, so one task orders them all.
    covered = days.filter("aceptado").select("dia").union(outside.select(F.explode("dias"))).filter("dia IS NOT NULL").distinct()
    following = covered.select("dia", F.lead("dia").over(Window.orderBy("dia")).alias("siguiente"))
    gaps = following.filter(F.datediff("siguiente", "dia") > 1).select(F.date_add("dia", 1).alias("desde"), F.date_sub("siguiente", 1).alias("hasta"))
    gap_days = gaps.select("desde", F.explode(F.sequence("desde", "hasta")).alias("dia"))

    rejected = days.filter(~F.col("aceptado")).join(gap_days, "dia").groupBy("desde").agg(F.sort_array(F.collect_set("workbook_id")).alias("rechazados"))
    lines = rows.filter(F.col("cufe_cude").isNotNull()).select("workbook_id", "cufe_cude", parse_issue_date(F.col("fecha_emision")).alias("dia"))
    judged = lines.join(broadcast_if_small(verdicts.select("workbook_id", "aceptado"), workbooks), "workbook_id")
    held_back = judged.filter(~F.col("aceptado")).join(gap_days, "dia").select("desde", "cufe_cude").distinct()
    # Ids compress well, so Spark would take all that were loaded for a small table and broadcast them.
    loaded = judged.filter("aceptado").select("cufe_cude").hint("merge")
    missing = held_back.join(loaded, "cufe_cude", "left_anti").groupBy("desde").agg(F.count(F.lit(1)).alias("documentos"))
    return gaps.join(rejected, "desde", "left").join(missing, "desde", "left").select(
        "desde", "hasta", (F.datediff("hasta", "desde") + 1).cast("long").alias("dias"),
        F.coalesce("rechazados", F.array().cast("array<bigint>")).alias("rechazados"),
        F.coalesce("documentos", F.lit(0)).cast("long").alias("documentos"),
    )
