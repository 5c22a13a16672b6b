"""Intermediate tables in the shared checkpoint folder, and their removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import work_dir

# Folders made by this process, by application, so that only these are ever removed.
_MADE: dict[str, list[str]] = {}


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Used where a costly intermediate result feeds several branches of a job: the
    table survives lost executors and cuts the lineage.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    _MADE.setdefault(spark.sparkContext.applicationId, []).append(path)
    return spark.read.schema(df.schema).parquet(path)


def clear_staged(spark: SparkSession) -> int:
    """Delete the tables that ``stage`` made in this session; returns how many.

    Call it once the results that read them are written.
    """
    paths = _MADE.pop(spark.sparkContext.applicationId, [])
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    for path in paths:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)
    return len(paths)
