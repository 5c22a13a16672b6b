"""Parquet sinks and scans for the silver table and the gold reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import SILVER_PARTITIONS, SILVER_SCHEMA


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = SILVER_PARTITIONS) -> None:
    """Replace the whole table at ``path``, laid out in folders by ``partition_by``.

    Overwrite is static: partitions absent from ``df`` are removed.  Rows are
    rebalanced on the partition columns first, so each folder gets few files,
    while adaptive execution splits a folder that holds a large share of rows
    over several tasks instead of one.
    """
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(*partition_by)
       .parquet(path))


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others are kept."""
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_report(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned report table."""
    df.write.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType = SILVER_SCHEMA,
                     partition_by: Sequence[str] = SILVER_PARTITIONS) -> DataFrame:
    """Read a partitioned table with declared types, columns in the declared order.

    Partition values are taken as text from the folder names, so ``01`` and ``1``
    stay distinct; an empty value, written as the default partition, reads as null.
    """
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[c] for c in partition_by]
    on_disk = T.StructType(data + parts)
    return spark.read.schema(on_disk).parquet(path).select(*schema.names)


def read_report(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
