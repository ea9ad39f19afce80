"""Batch-level health metrics for the update feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATE_ARRIVAL_THRESHOLD = timedelta(hours=168)
BASELINE_BATCHES = 4
NORMAL_VOLUME_RANGE = (0.5, 1.5)


def batch_monitor(updates: DataFrame) -> DataFrame:
    """Report redeliveries, late arrivals and null statuses per batch, and flag volume anomalies."""
    delay_micros = F.unix_micros("_ingested_at") - F.unix_micros("exported_at")
    batches = (
        updates.groupBy(
            "update_id",
            "_batch_id",
            "_ingested_at",
            "exported_at",
            F.isnull("loan_status").alias("blank"),
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("_batch_id")
        .agg(
            F.min("_ingested_at").alias("ingested_at"),
            F.sum("copies").alias("delivered_rows"),
            F.count("*").alias("updates"),
            F.count_if(
                delay_micros > LATE_ARRIVAL_THRESHOLD // timedelta(microseconds=1)
            ).alias("late_updates"),
            F.count_if("blank").alias("null_statuses"),
            F.max("exported_at").alias("newest_export"),
        )
    )
    # An unpartitioned window is safe here: there is one row per ingestion run, regardless of feed volume.
    window = Window.orderBy("ingested_at", "_batch_id").rowsBetween(
        -BASELINE_BATCHES, -1
    )
    baseline = F.when(
        F.count("*").over(window) == BASELINE_BATCHES, F.avg("updates").over(window)
    )
    bounds = [F.col("usual_updates") * factor for factor in NORMAL_VOLUME_RANGE]
    return batches.withColumn("usual_updates", baseline).withColumn(
        "volume_alert", ~F.col("updates").between(*bounds)
    )
