"""Spark session defaults and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from ledgerflow import preset

SALT_SETTING = "spark.ledgerflow.secret.salt"

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The codec of written tables.  Document ids are random hexadecimal digits, which zstd halves and Spark's default, snappy, leaves as they are.
COMPRESSION = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerflow") -> SparkSession:
    """A session with the settings the pipeline is tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the session time zone is UTC so that load times and
    reception times render the same on every machine.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if master.startswith("local"):  # a cluster brings its own number, fit for its data
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables: the cluster's checkpoint folder.

    It is read from the session.  Only a local session without one gets a
    fresh folder of its own; a cluster must name a shared folder, since a
    machine-local one would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    # The setting names the same folder in every session; Spark's own value is a new one below it each time.
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running ledgerflow jobs")
    folder = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def id_salt(spark: SparkSession) -> str:
    """The secret with which personal ids and names are hashed, from the setting ``spark.ledgerflow.secret.salt``.

    Without it the jobs use a public value, fit only for samples.  Spark hides
    settings with "secret" in their name from its logs.
    """
    return spark.conf.get(SALT_SETTING, preset.DEFAULT_SALT)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the storage root for one run of one job."""
    return f"{storage_root(spark)}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
