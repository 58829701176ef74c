"""What customers owe on credit sales, by month and by age.

A credit invoice is a sales invoice with payment code ``2``.  Payments come
from the accounting package, one row per instalment, and belong to the
customer of the credit invoice they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.functions import money, money_sum, month_start, operand
from ledgerflow.operators.dimensions import canonical_name, reference_month, sales_invoices


def credit_invoices(facts: DataFrame) -> DataFrame:
    """Sales invoices on credit."""
    return sales_invoices(facts).filter(F.col("forma_de_pago") == preset.CREDIT_TERMS)


def _invoice_customers(facts: DataFrame) -> DataFrame:
    """Document id, customer and issue date of every credit invoice, once per id."""
    return credit_invoices(facts).select("cufe_cude", F.col("nit_tercero").alias("nit"), "fecha_emision").dropDuplicates(["cufe_cude"])


def _is_paid():
    return F.col("paid_on").isNotNull() & F.col("amount_paid").isNotNull()


def received_payments(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments received for a credit invoice, with the invoice's customer as ``nit``."""
    return payments.filter(_is_paid()).join(_invoice_customers(facts), "cufe_cude")


def unmatched_payments(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments received whose document id is null or names no credit invoice."""
    return payments.filter(_is_paid()).join(_invoice_customers(facts), "cufe_cude", "left_anti")


def receivables_by_customer(classified: DataFrame, facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoiced, credited and paid amounts per customer and month, with the balance at the month's end.

    Every month from a customer's first movement to the latest issue month has
    a row.  Movements are summed per month first; months without any are filled
    in between two that have some, so no join with a calendar is needed.
    """
    zero = money(F.lit(0))
    notes = facts.filter((F.col("categoria") == preset.SALES) & (F.col("tipo_de_documento") == preset.CREDIT_NOTE_TYPE))

    def issued(documents: DataFrame, invoiced, credited) -> DataFrame:
        return documents.select(
            month_start(F.col("fecha_emision")).alias("periodo"), F.col("nit_tercero").alias("nit"),
            invoiced.alias("facturado"), credited.alias("notas_credito"), zero.alias("pagado"),
        )

    paid = received_payments(facts, payments).select(
        month_start(F.col("paid_on")).alias("periodo"), "nit", zero.alias("facturado"), zero.alias("notas_credito"),
        money(F.col("amount_paid")).alias("pagado"),
    )
    movements = issued(credit_invoices(facts), F.col("total_neto"), zero).union(issued(notes, zero, F.col("total_neto"))).union(paid)
    amounts = ("facturado", "notas_credito", "pagado")
    monthly = (
        movements.groupBy("periodo", "nit").agg(*[money_sum(F.col(c)).alias(c) for c in amounts])
        .withColumn("_referencia", reference_month(classified).scalar())
        .filter(F.col("periodo") <= F.col("_referencia"))
    )
    # One customer has at most twelve rows a year here.
    by_month = Window.partitionBy("nit").orderBy("periodo")
    change = operand(F.col("facturado"), 34) + operand(F.col("notas_credito"), 34) - operand(F.col("pagado"), 34)
    until = F.coalesce(F.add_months(F.lead("periodo").over(by_month), -1), F.col("_referencia"))
    filled = monthly.withColumns({"saldo": money(F.sum(money(change)).over(by_month)), "_hasta": until}).withColumn(
        "_mes", F.explode(F.sequence("periodo", "_hasta", F.expr("interval 1 month")))
    )
    moved = F.col("_mes") == F.col("periodo")
    return filled.select(F.col("_mes").alias("periodo"), "nit", *[F.when(moved, F.col(c)).otherwise(zero).alias(c) for c in amounts], "saldo")


def receivables_ageing(classified: DataFrame, facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer, open instalments by days overdue at the end of the latest issue month, and mean days to pay.

    An instalment's open amount never falls below zero: what is overpaid does
    not settle another, and credit notes are not set off.
    """
    instalments = payments.join(_invoice_customers(facts), "cufe_cude").withColumn("_corte", F.last_day(reference_month(classified).scalar()))
    paid = _is_paid() & (F.col("paid_on") <= F.col("_corte"))
    left = operand(F.col("amount_due")) - F.when(paid, operand(F.col("amount_paid"))).otherwise(operand(F.lit(0)))
    overdue = F.datediff("_corte", "due_on")
    bands = {
        "por_vencer": overdue <= 0,
        "vencido_30": overdue.between(1, 30),
        "vencido_60": overdue.between(31, 60),
        "vencido_90": overdue.between(61, 90),
        "vencido_mas": overdue > 90,
    }
    aged = instalments.withColumn("_abierto", F.greatest(money(left), money(F.lit(0)))).groupBy("nit").agg(
        *[money_sum(F.when(band, F.col("_abierto"))).alias(name) for name, band in bands.items()],
        F.avg(F.when(paid, F.datediff("paid_on", "fecha_emision"))).alias("dias_pago"),
    )
    return aged.join(canonical_name(classified).select("nit", "nombre"), "nit", "left").select("nit", "nombre", *bands, "dias_pago")
