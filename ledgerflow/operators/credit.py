"""Credit given to customers: which invoices credit notes settle, and how far balances have reached.

Credit invoices, credit notes and payments are those of
:mod:`ledgerflow.operators.receivables`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.functions import money, money_sum, operand
from ledgerflow.operators.blocks import in_blocks, with_other_blocks, within_block
from ledgerflow.operators.dimensions import reference_month
from ledgerflow.operators.receivables import credit_invoices, received_payments


def credit_notes(facts: DataFrame) -> DataFrame:
    """Credit notes to customers, on any payment terms."""
    return facts.filter((F.col("categoria") == preset.SALES) & (F.col("tipo_de_documento") == preset.CREDIT_NOTE_TYPE))


def _last_day(classified: DataFrame) -> Column:
    return F.last_day(reference_month(classified).scalar())


def _added(left: Column, right: Column) -> Column:
    return money(operand(F.coalesce(left, F.lit(0)), 34) + operand(F.coalesce(right, F.lit(0)), 34))


def open_invoices(classified: DataFrame, facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Credit invoices not fully paid at the end of the latest issue month, with what is open of each."""
    paid = received_payments(facts, payments).filter(F.col("paid_on") <= _last_day(classified)).groupBy("cufe_cude").agg(money_sum(F.col("amount_paid")).alias("pagado"))
    invoices = credit_invoices(facts).filter(F.col("cufe_cude").isNotNull()).dropDuplicates(["cufe_cude"]).join(paid, "cufe_cude", "left")
    return invoices.withColumn("abierto", _added(F.col("total_neto"), -F.col("pagado"))).filter(F.col("abierto") > 0)


def credit_note_allocation(classified: DataFrame, facts: DataFrame, payments: DataFrame) -> DataFrame:
    """What each credit note settles of the customer's open credit invoices, oldest first.

    Laid end to end in order of issue, a customer's notes cover the same line of
    pesos as its open invoices.  Every end of a note or an invoice cuts the line;
    the piece before a cut belongs to the next note and the next invoice that
    end there or later.  So two running totals and one look ahead replace a join
    of all notes with all invoices.  All three run in blocks, whatever a
    customer's share of the documents.  Beyond the last invoice a note's rest
    has a null ``factura``.
    """
    def lined_up(documents: DataFrame, is_note: bool, amount: Column) -> DataFrame:
        return documents.select(
            # Customers by a name that is never null, so that those without a tax id are one group.
            F.coalesce(F.concat(F.lit("="), F.col("nit_tercero")), F.lit("")).alias("cliente"), F.col("nit_tercero").alias("nit"),
            F.lit(is_note).alias("es_nota"), "fecha_emision", "cufe_cude", money(amount).alias("monto"),
        )

    notes = credit_notes(facts).filter(F.col("cufe_cude").isNotNull()).dropDuplicates(["cufe_cude"])
    documents = lined_up(notes, True, F.abs("total_neto")).union(lined_up(open_invoices(classified, facts, payments), False, F.col("abierto"))).filter(F.col("monto") > 0)

    blocks = in_blocks(documents, "cliente", "fecha_emision", "cufe_cude")
    sides = {"notas_antes": F.col("es_nota"), "facturas_antes": ~F.col("es_nota")}
    so_far = within_block("cliente", "fecha_emision", "cufe_cude")
    totals = with_other_blocks(blocks, "cliente", {name: money_sum(F.when(side, F.col("monto"))) for name, side in sides.items()}, F.sum)
    ends = [_added(F.col(name), F.sum(F.when(side, F.col("monto"))).over(so_far)) for name, side in sides.items()]
    cuts = totals.withColumn("hasta", F.when(F.col("es_nota"), ends[0]).otherwise(ends[1])).select("cliente", "nit", "es_nota", "cufe_cude", "hasta")

    line = in_blocks(cuts, "cliente", "hasta", "es_nota")
    note, invoice = F.when(F.col("es_nota"), F.col("cufe_cude")), F.when(~F.col("es_nota"), F.col("cufe_cude"))
    line = with_other_blocks(line, "cliente", {"desde_antes": F.max("hasta")}, F.max)
    following = {"nota_luego": F.min_by(note, F.when(F.col("es_nota"), F.col("hasta"))), "factura_luego": F.min_by(invoice, F.when(~F.col("es_nota"), F.col("hasta")))}
    line = with_other_blocks(line, "cliente", following, lambda name: F.last(name, ignorenulls=True), later=True)
    from_end = within_block("cliente", F.desc("hasta"), F.desc("es_nota"))
    in_order = Window.partitionBy("cliente", "_bloque").orderBy("hasta", "es_nota")
    pieces = line.select(
        "nit",
        F.coalesce(F.last(note, ignorenulls=True).over(from_end), "nota_luego").alias("nota"),
        F.coalesce(F.last(invoice, ignorenulls=True).over(from_end), "factura_luego").alias("factura"),
        _added(F.col("hasta"), -F.coalesce(F.lag("hasta").over(in_order), "desde_antes")).alias("importe"),
    )
    return pieces.filter(F.col("nota").isNotNull() & (F.col("importe") > 0))


def customer_credit_exposure(classified: DataFrame, facts: DataFrame, payments: DataFrame) -> DataFrame:
    """The largest balance each customer owed at the end of a day, the first such day, and the balance now.

    Movements are summed per customer and day before they are put in order, so
    the largest customer has no more rows there than the calendar has days.
    """
    def moved(documents: DataFrame, customer: str, day: str, amount: Column) -> DataFrame:
        return documents.select(F.col(customer).alias("nit"), F.col(day).alias("dia"), money(amount).alias("monto"))

    issued = [moved(documents, "nit_tercero", "fecha_emision", F.col("total_neto")) for documents in (credit_invoices(facts), credit_notes(facts))]
    paid = moved(received_payments(facts, payments), "nit", "paid_on", -money(F.col("amount_paid")))
    daily = issued[0].union(issued[1]).union(paid).filter(F.col("dia") <= _last_day(classified)).groupBy("nit", "dia").agg(money_sum(F.col("monto")).alias("cambio"))
    balance = money(F.sum("cambio").over(Window.partitionBy("nit").orderBy("dia")))
    largest = F.max(F.struct("saldo", (-F.unix_date("dia")).alias("antes")))
    reached = daily.withColumn("saldo", balance).groupBy("nit").agg(largest.alias("mayor"), F.max_by("saldo", "dia").alias("saldo_actual"))
    above = F.col("mayor.saldo") > 0
    return reached.select(
        "nit", F.when(above, F.col("mayor.saldo")).otherwise(money(F.lit(0))).alias("saldo_maximo"),
        F.when(above, F.date_from_unix_date((-F.col("mayor.antes")).cast("int"))).alias("fecha_maximo"), "saldo_actual",
    )
