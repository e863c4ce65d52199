"""Detect assets that stop sending readings and write the gaps to the versioned `silences` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from millwatch.constants import HOUR_MS
from millwatch.functions.times import utc_date
from millwatch.operators.traffic import compute_active_spans, with_resumed_ts
from millwatch.schemas import READINGS
from millwatch.sources.scratch import materialize
from millwatch.streaming.batches import StreamInput, MicroBatch, run_micro_batches
from millwatch.streaming.schedule import Schedule

SILENCE_COLUMNS = ("asset_id", "last_seen_ts", "resumed_ts")


def run(
    spark: SparkSession,
    readings: str,
    output: str,
    checkpoint: str,
    limit_ms: int = HOUR_MS,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Insert a silence when an asset sends nothing for more than `limit_ms`, and set `resumed_ts` when it resumes.

    The state holds each asset's latest active span and whether the silence following it has been written.
    """

    def process_batch(batch: MicroBatch) -> None:
        now = batch.clock(READINGS)
        new_spans = compute_active_spans(batch.rows(READINGS), limit_ms).withColumn(
            "stored", lit(False)
        )
        spans = materialize(
            with_resumed_ts(batch.with_carried("spans", new_spans), now)
        )
        is_silence = expr(f"coalesce(resumed_ts, {now}) - last_seen_ts > {limit_ms}")
        batch.carry(
            "spans",
            spans.filter("resumed_ts IS NULL")
            .withColumn("stored", is_silence)
            .drop("resumed_ts"),
        )

        updates = spans.filter(is_silence).filter(
            "resumed_ts IS NOT NULL OR NOT stored"
        )
        dated_updates = updates.select(
            *SILENCE_COLUMNS, utc_date("last_seen_ts").alias("last_seen_date")
        )
        batch.merge("silences", dated_updates, _merge_silences, "last_seen_date")

    return run_micro_batches(
        spark,
        [StreamInput(READINGS, readings, _select_asset_activity)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def _select_asset_activity(readings: DataFrame) -> DataFrame:
    return readings.select("asset_id", "ingest_ts")


def _merge_silences(stored: DataFrame, news: DataFrame) -> DataFrame:
    combined = stored.unionByName(news)
    return combined.groupBy("asset_id", "last_seen_ts", "last_seen_date").agg(
        expr("max(resumed_ts) AS resumed_ts")
    )
