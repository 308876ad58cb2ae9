"""Structured Streaming jobs: live event detection, live vessel state and
radio-log decoding as files arrive.

Each stream reads new files of a folder, and every micro-batch is folded
into shared state with ``foreachBatch``.  The stream's checkpoint records
progress; the state tables make each batch's effect idempotent, so a
restarted stream neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.config import DEFAULT_SETTINGS, DetectionSettings
from wakeline.session import materialize, use_utc
from wakeline.sources import nmea
from wakeline.streaming.store import EventStore


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def run_report_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    root: str,
    files_per_batch: int = 1,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    available_now: bool = True,
) -> EventStore:
    """Stream raw report files from ``source_dir`` into an ``EventStore`` at ``root``.

    Every micro-batch updates the pings, the events of the vessel-days it
    touches (retracting and replacing events that late rows change), the
    fleet status and the per-vessel last-known state.  With
    ``available_now`` the call processes what is there and returns;
    otherwise the stream keeps running.
    """
    use_utc(spark)
    store = EventStore(spark, root, settings)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        store.process(f"stream-{batch_id}", batch)

    _run(stream.writeStream.foreachBatch(fold), f"{root.rstrip('/')}/checkpoint", available_now)
    return store


def run_log_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    root: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> tuple[str, str]:
    """Decode radio log lines from files arriving in ``source_dir``.

    Decoded pings go to ``<root>/pings`` and undecodable lines, with their
    reason, to ``<root>/quarantine``; both are written per micro-batch into
    a folder named by the batch id, so a replayed batch overwrites itself.
    Returns the two folders.
    """
    use_utc(spark)
    base = root.rstrip("/")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        classified = materialize(nmea.classify_lines(batch)).withColumn("batch_id", F.lit(batch_id))
        good = classified.where(F.col("reason").isNull()).select(*nmea.NMEA_PING_COLUMNS, "batch_id")
        bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", "batch_id")
        good.write.mode("overwrite").parquet(f"{base}/pings/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(fold), f"{base}/checkpoint", available_now)
    return f"{base}/pings", f"{base}/quarantine"
