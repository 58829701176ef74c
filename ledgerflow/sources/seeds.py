"""Hand-kept lookup seeds kept as CSV files next to the code that uses them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerflow.sources.tables import TABLE_SCHEMAS


def load_seed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV lookup with a header row, read with a declared schema.

    Codes such as the payment-terms code stay text because the schema says so;
    a malformed line fails the read instead of turning into nulls.  Quoted
    fields may hold commas, doubled quotes and line breaks; a blank field is null.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST").option("multiLine", True).option("escape", '"')
    seed = reader.option("lineSep", "\n").schema(schema).csv(path)
    return seed.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in seed.schema])


def load_lookups(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The records of several lookup files in one table: ``tabla`` names the lookup, absent columns are null.

    ``paths`` maps a lookup's table name to its CSV file.
    """
    loaded = [load_seed_csv(spark, path, TABLE_SCHEMAS[name]).select(F.lit(name).alias("tabla"), "*") for name, path in paths.items()]
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), loaded)
