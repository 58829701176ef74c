"""Latest versions kept up by load, against the deduplication of the whole history."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow import preset
from ledgerflow.operators.bronze import BRONZE_SCHEMA
from ledgerflow.operators.silver import keep_latest
from ledgerflow.plans import latest
from ledgerflow.plans.latest import LatestVersions
from ledgerflow.plans.models import InvoiceModels
from ledgerflow.session import fresh_folder
from ledgerflow.sources.tables import read_export_tables
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def bronze(spark, data_root):
    lines = InvoiceModels(read_export_tables(spark, f"{data_root}/sf0.001")).bronze
    without_id = lines.limit(5).withColumn("cufe_cude", F.lit(None).cast("string"))
    return lines.union(without_id).cache()


@pytest.mark.parametrize("merged_share", [0.0, 0.3, 9.0])
def test_any_order_of_loads_gives_the_latest_versions(spark, bronze, monkeypatch, merged_share):
    monkeypatch.setattr(latest, "MERGED_SHARE", merged_share)
    times = sorted(row[0] for row in bronze.select("_fecha_carga").distinct().collect())
    groups = [times[i::5] for i in range(5)]
    random.Random(1).shuffle(groups)
    store = latest.LatestVersions(spark, fresh_folder(spark, "latest-test"), 4)
    assert store.read().isEmpty()
    for group in [*groups, groups[0]]:  # the first load comes twice
        store.add(bronze.filter(F.col("_fecha_carga").isin(group)))
    assert as_bag(store.read().collect()) == as_bag(keep_latest(bronze).collect())


def test_a_large_load_is_written_once(spark):
    store = latest.LatestVersions(spark, fresh_folder(spark, "latest-test"), 4)
    for first in (0, 20):
        made_up = {"cufe_cude": F.col("id").cast("string"), preset.LOAD_TIME: F.lit(f"t{first}")}
        store.add(spark.range(first, first + 30).select(*[made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA]))
        assert store._newest("all") and not store._newest("recent")


def test_only_the_load_is_shuffled(spark, bronze, monkeypatch):
    monkeypatch.setattr(latest, "MERGED_SHARE", 9.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = latest.LatestVersions(spark, fresh_folder(spark, "latest-test"), 4)
        for year in (2024, 2025):
            store.add(bronze.filter(F.year("periodo") == year))
        for kind in ("all", "recent"):  # as another session finds them
            spark.sql(f"DROP TABLE {store._table_name(store._newest(kind)[1])}")
        assert "Exchange" not in store.read()._jdf.queryExecution().executedPlan().toString()
        _, large, recent = store._tables()
        load = large.sparkSession.createDataFrame(recent.limit(3).collect(), recent.schema).repartition(4, latest.KEY)
        plan = latest.newer_versions(large, load)._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall("Exchange", plan)) == 1 and "Bucketed: true" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_changes_of_a_load_are_what_it_replaces(spark):
    # Made-up versions of documents.
    def lines(*versions):
        given = spark.createDataFrame(versions, f"cufe_cude string, {preset.LOAD_TIME} string, total double")
        return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA])

    store = LatestVersions(spark, fresh_folder(spark, "changes-test"), buckets=2)
    changed = lambda load: sorted(map(tuple, store.changes(load, "signo").select("signo", F.coalesce("cufe_cude", F.lit("-")), preset.LOAD_TIME, "total").collect()))
    first = lines(*[(f"d{i}", "t2", 1.0) for i in range(30)], ("a", "t2", 1.0), ("a", "t1", 5.0), (None, "t2", 1.0))
    assert len(changed(first)) == 32
    store.add(first)
    second = lines(("a", "t3", 2.0), ("b", "t1", 1.0), ("d1", "t1", 9.0), ("d2", "t2", 1.0), (None, "t3", 4.0))
    expected = [(-1, "-", "t2", 1.0), (-1, "a", "t2", 1.0), (1, "-", "t3", 4.0), (1, "a", "t3", 2.0), (1, "b", "t1", 1.0)]
    assert changed(second) == expected
    store.add(second)
    assert changed(second) == [] == changed(first)
    assert changed(lines(("a", "t4", 3.0), ("d3", "t3", 3.0))) == [(-1, "a", "t3", 2.0), (-1, "d3", "t2", 1.0), (1, "a", "t4", 3.0), (1, "d3", "t3", 3.0)]


def test_a_load_is_shuffled_once(spark, bronze):
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = latest.LatestVersions(spark, fresh_folder(spark, "latest-test"), buckets)
    plan = store._dealt(bronze)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\((?:_clave|cufe_cude)#", plan)) == 1
