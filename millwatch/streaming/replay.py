"""Backfill by replaying archived tables through a streaming job, in deliveries split by arrival time."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from millwatch.concurrency import SideBySide
from millwatch.schemas import Table
from millwatch.session import (
    MIN_REPLAY_DELIVERIES,
    TASK_INPUT_BYTES,
    small_splits,
    unsorted_writes,
)
from millwatch.sources.arrivals import Arrivals
from millwatch.sources.scratch import create_scratch_folder
from millwatch.sources.sizes import estimate_parallelism
from millwatch.sources.storage import Storage
from millwatch.sources.tables import read_table
from millwatch.streaming.schedule import Schedule, RunUntil

# Approximate row limit per delivery. Larger tables are split into more deliveries.
ROWS_PER_DELIVERY = 2_000_000_000

# Up to this many deliveries, each scan task writes one file per delivery. Above it, rows are rebalanced first.
MAX_FILES_PER_TASK = 8

# Parquet files only split at row group boundaries, so row groups must be smaller than a streaming task's input.
ROW_GROUPS_PER_TASK = 2


def replay(job: Callable, spark: SparkSession, data_dir: str, **arguments) -> str:
    """Run a job's `run` function to completion over the tables in `data_dir` and return its output folder.

    Each `Table` argument is replaced by the inbox folder that receives its rows; other arguments are passed through.
    The job stops after every delivery and resumes from its checkpoint for the next.
    """
    scratch_dir = create_scratch_folder(spark, "replay")
    output = f"{scratch_dir}/output"
    inboxes = {
        name: f"{scratch_dir}/inbox/{name}"
        for name, value in arguments.items()
        if isinstance(value, Table)
    }
    tables = {inbox: arguments[name] for name, inbox in inboxes.items()}
    for is_last in replay_tables(spark, data_dir, tables):
        schedule = Schedule(RunUntil.DRAINED if is_last else RunUntil.CAUGHT_UP)
        job(
            spark,
            **arguments | inboxes,
            output=output,
            checkpoint=f"{scratch_dir}/checkpoint",
            schedule=schedule,
        )
    Storage(spark, scratch_dir).remove_own(f"{scratch_dir}/inbox")
    return output


def replay_tables(
    spark: SparkSession, data_dir: str, tables: dict[str, Table]
) -> Iterator[bool]:
    """Publish tables to their inbox folders one arrival-time range at a time, yielding whether each was the last.

    The first table determines the ranges. It is delivered even if empty, so that a job always creates its outputs.
    """
    first_inbox, first_table = next(iter(tables.items()))
    archive = read_table(spark, data_dir, first_table)
    arrivals = Arrivals.of(archive, first_table.arrival)
    start_times = arrivals.starts(
        max(MIN_REPLAY_DELIVERIES.of(spark), arrivals.count // ROWS_PER_DELIVERY + 1)
    )
    rows_per_file = (
        arrivals.count // (len(start_times) * estimate_parallelism(archive)) + 1
    )
    # If the session allows too few open files, each task still falls back to sorting its rows by delivery.
    with unsorted_writes(spark), small_splits(spark), SideBySide(spark) as writes:
        for inbox, table in tables.items():
            writer = _assign_delivery(
                read_table(spark, data_dir, table), table, start_times
            ).write.partitionBy("delivery")
            writer = writer.option(
                "parquet.block.size", TASK_INPUT_BYTES.of(spark) // ROW_GROUPS_PER_TASK
            )
            if inbox == first_inbox:
                writer = writer.option("maxRecordsPerFile", rows_per_file)
            writes.start(writer.parquet, f"{inbox}/_waiting")
    if not arrivals.count:
        archive.write.parquet(f"{first_inbox}/delivery=0")

    storage = Storage(spark, first_inbox)
    for delivery_id in range(len(start_times)):
        for inbox in tables:
            if storage.exists(f"{inbox}/_waiting/delivery={delivery_id}"):
                storage.publish(
                    f"{inbox}/_waiting/delivery={delivery_id}",
                    f"{inbox}/delivery={delivery_id}",
                )
        yield delivery_id == len(start_times) - 1


def _assign_delivery(rows: DataFrame, table: Table, start_times: range) -> DataFrame:
    bucket_expr = f"({table.arrival} - {start_times.start}) DIV {start_times.step}"
    with_delivery = rows.selectExpr(
        "*", f"greatest(0, least({len(start_times) - 1}, {bucket_expr})) AS delivery"
    )
    return (
        with_delivery
        if len(start_times) <= MAX_FILES_PER_TASK
        else with_delivery.hint("rebalance", "delivery")
    )
