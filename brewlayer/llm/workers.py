"""What Python workers need before they read texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import ship_package

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ready_workers(spark: SparkSession) -> None:
    """Ship this package, and hand out texts in batches of 1000 rows instead of 10000.

    Texts are much longer than most rows, and what is made of them longer still, so this
    bounds a worker's memory.  Another number set in the session stays as it is.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_ROWS, "10000") == "10000":
        spark.conf.set(BATCH_ROWS, "1000")
