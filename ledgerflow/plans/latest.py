"""The latest version of every document, kept up load by load without shuffling what is stored.

Versions are stored in tables bucketed by document id.  A load is reduced to one
row per id and dealt out into the same buckets, and then each bucket meets its
own stored rows: only the load is shuffled.  Most documents lie in a large table
that is read but not rewritten; loads go into a small table of recent versions,
which is merged into the large one once it has grown to a tenth of it.  Reading
joins the two bucket by bucket.

The newest version wins whatever the order of loads, and storing a load twice
changes nothing, so a run that stopped can simply be repeated.  A table counts
from the moment it is complete.  One writer at a time may add loads; older
tables stay on disk until their owner removes them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import preset
from ledgerflow.operators.bronze import BRONZE_SCHEMA
from ledgerflow.operators.silver import keep_latest
from ledgerflow.session import COMPRESSION, fresh_folder, path_exists

# Recent versions are merged into the large table from this share of its rows on.
MERGED_SHARE = 0.1
# The document id with a sign before it, so that documents without an id have a key too.
KEY = "_clave"
STORED_SCHEMA = T.StructType([T.StructField(KEY, T.StringType()), *BRONZE_SCHEMA.fields])
# What decides between two versions: the load time, then all columns in table order.
_ORDER = [preset.LOAD_TIME, *[name for name in BRONZE_SCHEMA.names if name != preset.LOAD_TIME]]


def newer_versions(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per key of two tables that hold one each: the version that deduplicating both would keep."""
    sides = [
        side.select(F.col(KEY).alias(f"{KEY}_{i}"), F.struct(*_ORDER).alias(f"_version_{i}"))
        for i, side in enumerate((left, right))
    ]
    both = sides[0].join(sides[1], F.col(f"{KEY}_0") == F.col(f"{KEY}_1"), "full")
    held = [F.when(F.col(f"{KEY}_{i}").isNotNull(), F.col(f"_version_{i}")) for i in range(2)]
    newest = both.select(F.coalesce(f"{KEY}_0", f"{KEY}_1").alias(KEY), F.greatest(*held).alias("_version"))
    return newest.select(KEY, *[F.col(f"_version.{name}").alias(name) for name in BRONZE_SCHEMA.names])


class LatestVersions:
    """A store of latest document versions below ``folder``, in a fixed number of ``buckets``.

    Choose as many buckets as tasks should read the whole store; another number
    is another store.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 200):
        self.spark = spark
        self.folder = f"{folder.rstrip('/')}/{buckets}-buckets"
        self.buckets = buckets

    def _newest(self, kind: str) -> tuple[int, str] | None:
        """The number of loads in the newest complete table of a kind, and its place."""
        if not path_exists(self.spark, self.folder):
            return None
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        names = [status.getPath().getName() for status in path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
        found = sorted(((int(match[1]), match[0]) for match in (re.fullmatch(rf"{kind}-(\d+)-\w+", name) for name in names) if match), reverse=True)
        return next(((loads, f"{self.folder}/{name}") for loads, name in found if path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS")), None)

    @staticmethod
    def _table_name(location: str) -> str:
        return f"latest_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"

    def _table(self, location: str) -> DataFrame:
        """A stored table; a session that did not write it learns its buckets here."""
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in STORED_SCHEMA)
        name = self._table_name(location)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return self.spark.table(name)

    def _store(self, rows: DataFrame, kind: str, loads: int) -> DataFrame:
        location = f"{self.folder}/{kind}-{loads:09d}-{uuid.uuid4().hex[:8]}"
        rows.write.format("parquet").bucketBy(self.buckets, KEY).sortBy(KEY).option("path", location).option("compression", COMPRESSION).saveAsTable(self._table_name(location))
        return self._table(location)

    def _tables(self) -> tuple[int, DataFrame | None, DataFrame | None]:
        """Loads stored so far, the large table, and the recent versions not merged into it yet."""
        large, recent = self._newest("all"), self._newest("recent")
        if recent and large and recent[0] <= large[0]:
            recent = None
        return max(table[0] for table in (large, recent, (0, "")) if table), *(self._table(table[1]) if table else None for table in (large, recent))

    def _dealt(self, load: DataFrame) -> DataFrame:
        """One row per key of a load, dealt out like the stored tables.

        Versions are compared by the key that deals them out, so that Spark
        shuffles the load once if it uses as many partitions as there are buckets.
        """
        key = F.coalesce(F.concat(F.lit("="), F.col("cufe_cude")), F.lit(""))
        return keep_latest(load.select(key.alias(KEY), *BRONZE_SCHEMA.names), KEY).repartition(self.buckets, KEY)

    def changes(self, load: DataFrame, sign: str) -> DataFrame:
        """What adding a load would change: versions it replaces, with -1 in the column ``sign``, and new latest ones, with 1.

        The load meets each stored table bucket by bucket, so only the load is shuffled.
        """
        _, *tables = self._tables()
        met = self._dealt(load).select(KEY, F.struct(*_ORDER).alias("_nueva"))
        held = []
        for i, table in enumerate(table for table in tables if table):
            stored = table.select(F.col(KEY).alias(f"{KEY}_{i}"), F.struct(*_ORDER).alias(f"_version_{i}"))
            met = met.join(stored, F.col(KEY) == F.col(f"{KEY}_{i}"), "left")
            held.append(F.when(F.col(f"{KEY}_{i}").isNotNull(), F.col(f"_version_{i}")))
        old = F.greatest(*held) if len(held) > 1 else held[0] if held else F.lit(None).cast(met.schema["_nueva"].dataType)
        newer = met.select("_nueva", old.alias("_vieja")).filter("_vieja IS NULL OR _nueva > _vieja")
        both = F.array(F.struct(F.lit(-1).alias(sign), F.col("_vieja").alias("_version")), F.struct(F.lit(1).alias(sign), F.col("_nueva").alias("_version")))
        signed = newer.select(F.inline(both)).filter("_version IS NOT NULL")
        return signed.select(*[F.col(f"_version.{name}").alias(name) for name in BRONZE_SCHEMA.names], sign)

    def add(self, load: DataFrame) -> None:
        """Store the bronze lines of one load."""
        loads, large, recent = self._tables()
        new = self._dealt(load)
        if not recent and (not large or load.count() >= MERGED_SHARE * large.count()):
            # A load of this size is merged at once, so that it is not written twice.
            self._store(newer_versions(large, new) if large else new, "all", loads + 1)
            return
        recent = self._store(newer_versions(recent, new) if recent else new, "recent", loads + 1)
        if not large or recent.count() >= MERGED_SHARE * large.count():
            self._store(newer_versions(large, recent) if large else recent, "all", loads + 1)

    def read(self) -> DataFrame:
        """The latest version of every document, as bronze lines."""
        _, large, recent = self._tables()
        if not large:
            return recent.drop(KEY) if recent else self.spark.createDataFrame([], BRONZE_SCHEMA)
        return (newer_versions(large, recent) if recent else large).drop(KEY)


def add_history(store: LatestVersions, bronze: DataFrame) -> None:
    """Fill a store from a bronze history, one load for every year of load times: a large load costs little more than a small one."""
    spark, folder = store.spark, fresh_folder(store.spark, "history-by-load")
    bronze.withColumn("_anio_carga", F.substring(preset.LOAD_TIME, 1, 4)).write.partitionBy("_anio_carga").parquet(folder, compression=COMPRESSION)
    history = spark.read.schema(T.StructType([*BRONZE_SCHEMA.fields, T.StructField("_anio_carga", T.StringType())])).parquet(folder)
    for year in [row[0] for row in history.select("_anio_carga").distinct().orderBy("_anio_carga").collect()]:
        store.add(history.filter(F.col("_anio_carga") == year))
