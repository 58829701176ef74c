"""Properties of the model graph and checks on its physical plans."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.operators import silver
from ledgerflow.plans.models import InvoiceModels
from ledgerflow.sources.tables import read_export_tables

from tests.conftest import as_bag


@pytest.fixture(scope="module")
def models(spark, data_root):
    return InvoiceModels(read_export_tables(spark, f"{data_root}/sf0.01"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_ignores_input_order(spark, models):
    bronze = models.bronze
    shuffled = bronze.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert as_bag(silver.keep_latest(shuffled).collect()) == as_bag(silver.keep_latest(bronze).collect())


def test_report_has_one_row_per_fact(models):
    assert models.report.count() == models.facts.count()


def test_monthly_sums_equal_fact_sums(models):
    balance = models.balance.agg(
        F.sum("ingresos_ventas"), F.sum("compras"), F.sum("prestadores"), F.sum("nomina")
    ).first()
    facts = models.facts.agg(*[
        F.sum(F.when(F.col("categoria") == c, F.col("base_neta"))) for c in preset.COMMERCIAL_CATEGORIES
    ]).first()
    payroll = models.payroll.agg(F.sum("total_nomina")).first()[0]
    assert tuple(balance)[:3] == tuple(v or Decimal(0) for v in facts)
    assert balance[3] == payroll


def test_lookups_are_broadcast_and_no_python_runs(models):
    plan = _plan(models.report)
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    classified = _plan(models.classified)
    assert "BroadcastExchange" in classified and "SortMergeJoin" not in classified


def test_dedup_is_limited_before_the_shuffle(models):
    plan = _plan(models.latest)
    assert plan.count("WindowGroupLimit") == 2
    assert "Partial" in plan and "Final" in plan
