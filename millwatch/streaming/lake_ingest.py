"""Stream enriched readings into the lake: a versioned table partitioned by `event_date`, or a catalog table."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.operators.enrichment import enrich, to_lake_rows
from millwatch.operators.registry import with_site
from millwatch.schemas import ASSETS, READINGS, REGISTRY_CHANGES, SITES
from millwatch.sources.catalog import append_batch
from millwatch.sources.tables import read_tables
from millwatch.streaming.batches import StreamInput, MicroBatch, run_micro_batches
from millwatch.streaming.enrichment import enrich_on_arrival
from millwatch.streaming.intake import usable_readings
from millwatch.streaming.schedule import Schedule


def run(
    spark: SparkSession,
    readings: str,
    registry: str,
    output: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Commit all usable readings, regardless of lateness, to the lake with their site, thresholds and calibration.

    The registry export is reloaded for each commit. Outputs: the `lake` versioned table and the `quarantine` log.
    """

    def process_batch(batch: MicroBatch) -> None:
        assets, sites = read_tables(batch.spark, registry, ASSETS, SITES)
        batch.commit(
            "lake",
            to_lake_rows(with_site(enrich(usable_readings(batch), assets), sites)),
            "event_date",
        )

    return run_micro_batches(
        spark,
        [StreamInput(READINGS, readings)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def run_into_catalog(
    spark: SparkSession,
    readings: str,
    changes: str,
    registry: str,
    table: str,
    output: str,
    checkpoint: str,
    table_format: str = "iceberg",
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Stream every usable reading into a catalog table, enriched from the registry as of its arrival time.

    The job consumes the change log but never waits for it. Unusable rows go to the `quarantine` log in `output`.
    """

    def process_batch(batch: MicroBatch) -> None:
        enriched = enrich_on_arrival(batch, usable_readings(batch), registry)
        append_batch(to_lake_rows(enriched), table, batch.name, table_format)

    inputs = [StreamInput(READINGS, readings), StreamInput(REGISTRY_CHANGES, changes)]
    return run_micro_batches(spark, inputs, process_batch, output, checkpoint, schedule)
