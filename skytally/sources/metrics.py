"""Log and persist quality metrics for job results."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skytally.sources.folders import join_path

log = logging.getLogger(__name__)


def report_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log the metrics and write them as a single JSON record to ``<folder>/metrics``."""
    log.info(
        "%s: %s",
        folder,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    metrics_df = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in metrics.items())
    )
    metrics_df.write.json(
        join_path(folder, "metrics"), mode="overwrite", ignoreNullFields=False
    )
