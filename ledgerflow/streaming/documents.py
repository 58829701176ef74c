"""Latest document versions, maintained as loads stream in.

The stream carries bronze lines (one load after another, in any order and
any grouping).  A stateful aggregation keeps, per document id, the version
with the greatest load time (ties broken as in batch), so a load that
arrives after a later one never replaces it.  Every micro-batch emits only
the documents it changed; they are written as one partition per batch id,
overwritten when a batch is replayed after a failure, so a restart neither
loses nor doubles a load.  Readers take the newest emitted version per id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow import preset
from ledgerflow.operators import silver
from ledgerflow.operators.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from ledgerflow.session import path_exists

BATCH = "_batch_id"
# The state holds every document, more than fits in memory, so it is kept on disk with a bounded cache.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
CHANGES_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField(BATCH, T.LongType())])


def latest_versions(bronze_stream: DataFrame) -> DataFrame:
    """Per document id, the running latest version (a streaming aggregation)."""
    ordered = [preset.LOAD_TIME] + [c for c in BRONZE_COLUMNS if c != preset.LOAD_TIME]
    latest = bronze_stream.groupBy("cufe_cude").agg(F.max(F.struct(*ordered)).alias("_latest"))
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in BRONZE_COLUMNS])


def _snapshot_versions(spark: SparkSession, output: str) -> list[int]:
    folder = f"{output}/snapshots"
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def read_latest_documents(spark: SparkSession, output: str) -> DataFrame:
    """The maintained documents, untyped: the newest version of every id.

    Reads the latest compacted snapshot, if any, and only the change
    partitions written after it (the batch-id filter prunes the older ones).
    """
    versions = _snapshot_versions(spark, output)
    parts = []
    if versions:
        snapshot = spark.read.schema(BRONZE_SCHEMA).parquet(f"{output}/snapshots/v={versions[-1]:012d}")
        parts.append(snapshot.withColumn(BATCH, F.lit(versions[-1]).cast("long")))
    if path_exists(spark, f"{output}/changes"):
        changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{output}/changes")
        if versions:
            changes = changes.filter(F.col(BATCH) > versions[-1])
        parts.append(changes)
    if not parts:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = combined.groupBy("cufe_cude").agg(F.max(F.struct(BATCH, *BRONZE_COLUMNS)).alias("_v"))
    return newest.select(*[F.col(f"_v.{c}").alias(c) for c in BRONZE_COLUMNS])


def compact_latest_documents(spark: SparkSession, output: str) -> int | None:
    """Write the current documents as a snapshot, versioned by the last batch it covers.

    Later reads start from the snapshot and the changes after it.  Nothing is
    deleted: older change partitions are simply no longer read.
    """
    if not path_exists(spark, f"{output}/changes"):
        return None
    last = spark.read.schema(CHANGES_SCHEMA).parquet(f"{output}/changes").agg(F.max(BATCH)).first()[0]
    if last is None or (_snapshot_versions(spark, output) or [-1])[-1] >= last:
        return None
    current = read_latest_documents(spark, output)
    current.write.mode("overwrite").parquet(f"{output}/snapshots/v={last:012d}")
    return last


def start_latest_documents(
    bronze_stream: DataFrame,
    output: str,
    checkpoint: str,
    after_batch: Callable[[SparkSession, int], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start maintaining the latest documents under ``output``.

    ``after_batch`` runs once a batch's changes are written, for views kept
    in step with the documents (such as the monthly balance).
    """
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(f"{output}/changes")
        )
        if after_batch is not None:
            after_batch(batch.sparkSession, batch_id)

    writer = (
        latest_versions(bronze_stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return _started_with(bronze_stream.sparkSession, writer, STATE_SETTINGS)


def _started_with(spark: SparkSession, writer: DataStreamWriter, settings: dict[str, str]) -> StreamingQuery:
    """Start a stream with settings of its own: it keeps those that hold at its start, and the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def typed_latest_documents(spark: SparkSession, output: str) -> DataFrame:
    """The maintained documents typed like the batch silver documents."""
    return silver.type_documents(read_latest_documents(spark, output))
