"""Column profiles of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StringType, StructType

from tessera.sources.formats import TEXT_OPTIONS
from tessera.sources.tables import SCHEMAS, load


def _comparable(value: Column, kind: DataType) -> Column:
    """The value with one form for each set of equal numbers: one NaN, and no negative zero."""
    if isinstance(kind, (DoubleType, FloatType)):
        return F.when(F.isnan(value), F.lit(float("nan"))).otherwise(value + F.lit(0.0))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _comparable(x, kind.elementType))
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*(_comparable(value[f.name], f.dataType).alias(f.name) for f in kind)))
    return value


def value_digest(value: Column, kind: DataType) -> Column:
    """16 bytes that are equal for equal values of a column; null for null."""
    whole = value if isinstance(kind, StringType) else F.to_json(F.struct(_comparable(value, kind).alias("v")), {"ignoreNullFields": "false", **TEXT_OPTIONS})
    return F.when(value.isNotNull(), F.unhex(F.md5(whole)))


def profile(table: DataFrame) -> DataFrame:
    """``column_name, rows, nulls, distinct_values`` of every column, exact, in one pass.

    Columns are turned into one long table of (column, digest).  It is counted by value
    before it is counted by column, so neither a frequent value nor a column is a hot key.
    """
    spark, names = table.sparkSession, table.columns
    digests = F.array(*(value_digest(F.col(f"`{f.name}`"), f.dataType) for f in table.schema))
    values = table.select(F.posexplode(digests).alias("place", "digest")).groupBy("place", "digest").agg(F.count("*").alias("n"))
    counts = values.groupBy("place").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("digest").isNull(), F.col("n"))).alias("nulls"),
                                         F.count("digest").alias("distinct_values"))
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return spark.createDataFrame(list(enumerate(names)), "place int, column_name string").join(counts, "place", "left").select("column_name", *found)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the raw tables."""
    profiles = [profile(load(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values FROM {table}"
    for table, schema in SCHEMAS.items() for column in (field.split(" ")[0] for field in schema.split(", ")))
