"""Run a job as a `foreachBatch` stream with multiple exactly-once outputs.

Spark's keyed state operators send all rows for a key to one task, and the data is skewed: one machine may produce a
third of the stream. Jobs that need ordered rows therefore apply the batch operators, which split hot keys, to each
micro-batch, and persist state between batches as small tables alongside the checkpoint.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millwatch.concurrency import SideBySide
from millwatch.constants import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS, MAX_CLOCK_DRIFT_MS
from millwatch.schemas import Table
from millwatch.sources import kafka
from millwatch.sources.arrivals import Arrivals
from millwatch.sources.expiry import expire_versions
from millwatch.sources.logs import (
    AppendLog,
    LineProtocolLog,
    format_batch_name,
    parse_batch_progress,
)
from millwatch.sources.scratch import scratch_scope, write_and_read
from millwatch.sources.storage import Storage
from millwatch.sources.tables import empty_frame, read_stream
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming.carried import (
    BatchState,
    StatePart,
    mark_final_batch,
    mark_drained,
    raise_if_drained,
)
from millwatch.streaming.schedule import Schedule, RunUntil

# Number of commits between expirations of old versions, for tables that a stream repeatedly rewrites.
COMMITS_PER_EXPIRY = 60

# A batch's cached DataFrames only live for seconds, so skip compression and let Spark coalesce small partitions.
MICRO_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_EMPTY_ARRIVALS = Arrivals(0, MAX_TIMESTAMP_MS, MIN_TIMESTAMP_MS)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamInput:
    """An input table and the location to stream it from.

    `prepare` is a row-level transformation, such as decoding or column selection. It runs in the streaming query
    plan, where Spark can push pruning down to the source, and must preserve the table's arrival column.
    """

    table: Table
    location: str
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def read(self, spark: SparkSession, max_files: int | None) -> DataFrame:
        rows = read_stream(spark, self.location, self.table, max_files)
        return rows if self.prepare is None else self.prepare(rows)


class MicroBatch:
    """A single micro-batch of a job: its input rows, the previous batch's state, and its outputs.

    Writes start immediately and run concurrently. State is committed only after all of them succeed, so a retried
    batch starts from the same state, and the sinks use its `name` to detect the retry.
    """

    def __init__(
        self,
        rows: DataFrame,
        tables: list[Table],
        name: str,
        output: str,
        state: BatchState,
        slack_ms: int,
        convert: Callable[["MicroBatch"], DataFrame] | None = None,
    ):
        self.spark = rows.sparkSession
        self.name = name
        self._rows = rows
        self._tables = tables
        self._output = output
        self._state = state
        self._slack_ms = slack_ms
        self._convert = convert
        self._writes = SideBySide(self.spark)
        self._cached: list[DataFrame] = []
        self._arrivals: dict[str, Arrivals] = {}
        self._clocks: dict[str, int] = {}

    def run(self, process_batch: Callable[["MicroBatch"], None]) -> None:
        """Process the batch. Sources are scanned once, and arrival statistics are collected in the same pass."""
        try:
            with scratch_scope(), self._writes:
                self._arrivals = (
                    self._cache_inputs()
                    if self._convert is None
                    else self._cache_converted()
                )
                _log.info("batch %s: %s", self.name, self._arrivals)
                process_batch(self)
            self._state.save()
        finally:
            self._state.discard_unused()
            for df in reversed(self._cached):
                df.unpersist()

    def rows(self, table: Table) -> DataFrame:
        """Return this batch's rows for one input, after `prepare` and `convert` have been applied."""
        struct_columns = [f"_{input_table.name}" for input_table in self._tables]
        index = struct_columns.index(f"_{table.name}")
        rows = self._rows.filter(f"_input = {index}Y")
        return (
            rows.select(f"{struct_columns[index]}.*")
            if index
            else rows.drop("_input", *struct_columns[1:])
        )

    def cache(self, rows: DataFrame) -> DataFrame:
        """Eagerly cache a DataFrame until the batch ends, so that concurrent writes do not each recompute it."""
        self._cached.append(rows.persist())
        rows.select().write.format("noop").mode("append").save()
        return rows

    def clock(self, table: Table) -> int:
        """Return an input's arrival-time watermark (all earlier rows have arrived), or `MAX_TIMESTAMP_MS` on drain."""
        if self._state.is_last:
            return MAX_TIMESTAMP_MS
        if table.name not in self._clocks:
            arrivals = self._arrivals.get(table.name, _EMPTY_ARRIVALS)
            lateness_ms = self._state.inherited_clock(table.name) - arrivals.first_ms
            if lateness_ms > self._slack_ms and not table.has_replays:
                _log.warning(
                    "%s goes back %d ms in arrival time, which is beyond the slack",
                    table.name,
                    lateness_ms,
                )
            self._clocks[table.name] = (
                self._state.advance_clock(table.name, arrivals.last_ms) - self._slack_ms
            )
        return self._clocks[table.name]

    def event_clock(self, table: Table) -> int:
        """Return an input's `safe_ts` watermark. Timestamp clamping guarantees all earlier readings have arrived."""
        return self.clock(table) - MAX_CLOCK_DRIFT_MS

    def carried(self, name: str, initial: DataFrame | None = None) -> DataFrame | None:
        """Return the named state table from the previous batch, or `initial` in the first batch."""
        previous_state = self._state.inherited_table(name)
        return initial if previous_state is None else previous_state

    def with_carried(
        self, name: str, rows: DataFrame, initial: DataFrame | None = None
    ) -> DataFrame:
        previous_state = self.carried(name, initial)
        return rows if previous_state is None else rows.unionByName(previous_state)

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save rows as state for the next batch."""
        if not self._state.is_last:
            self._writes.start(
                rows.write.parquet, self._state.folder_for(name, rows.schema)
            )

    def carry_and_use(self, name: str, rows: DataFrame) -> DataFrame:
        """Save rows as state for the next batch and read them back as a plain table scan with a known size."""
        return write_and_read(rows, self._state.folder_for(name, rows.schema))

    def carry_time(self, name: str, time_ms: int) -> int:
        """Save a timestamp for the next batch and return the one saved by the previous batch."""
        self._state.advance_clock(name, time_ms)
        return self._state.inherited_clock(name)

    def first_time(self, name: str, time_ms: int) -> int:
        """Return the timestamp that the job's first batch saved under `name`, ignoring values passed later."""
        previous_ms = self._state.inherited_clock(name)
        return self._state.advance_clock(
            name, time_ms if previous_ms == MIN_TIMESTAMP_MS else previous_ms
        )

    def keep(
        self, name: str, rows: DataFrame, time_column: str, cutoff_ms: int
    ) -> None:
        """Retain new rows in state until `cutoff_ms`, which never decreases, passes their `time_column` value.

        Each row is written once, however long it is retained. A batch's folder is deleted once all its rows expire.
        """

        def write_part() -> None:
            folder = self._state.new_part_folder(name)
            part = StatePart(
                folder,
                *Arrivals.of(
                    write_and_read(
                        rows.filter(f"{time_column} >= {cutoff_ms}"), folder
                    ),
                    time_column,
                ),
            )
            self._state.pass_on_parts(
                name, [*retained_parts, part] if part.count else retained_parts
            )

        cutoff_ms = self._state.advance_clock(f"kept/{name}", cutoff_ms)
        retained_parts = [
            part
            for part in self._state.inherited_parts(name)
            if part.last_ms >= cutoff_ms
        ]
        if self._state.is_last:
            self._state.pass_on_parts(name, [])
        else:
            self._writes.start(write_part)

    def kept(
        self,
        name: str,
        schema: StructType,
        time_column: str,
        before_ms: int = MAX_TIMESTAMP_MS,
    ) -> DataFrame:
        """Return the previous batch's retained rows earlier than `before_ms`, skipping folders outside that range."""
        folders = [
            part.folder
            for part in self._state.inherited_parts(name)
            if part.first_ms < before_ms
        ]
        rows = (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_frame(self.spark, schema)
        )
        return rows.filter(
            f"{time_column} >= {self._state.inherited_clock(f'kept/{name}')} AND {time_column} < {before_ms}"
        )

    def backlog(self, name: str, table: Table) -> tuple[int, int]:
        """Return an upper bound on the count of new input rows plus those under `name`, and their earliest time."""
        parts = [
            *self._state.inherited_parts(name),
            self._arrivals.get(table.name, _EMPTY_ARRIVALS),
        ]
        return sum(part.count for part in parts), min(part.first_ms for part in parts)

    def release(
        self, name: str, rows: DataFrame, time_column: str, watermark_ms: int
    ) -> DataFrame:
        """Return the new and buffered rows whose `time_column` is before `watermark_ms`, and buffer the rest."""
        self.keep(name, rows, time_column, watermark_ms)
        watermark_ms = self._state.advance_clock(f"kept/{name}", watermark_ms)
        return rows.filter(f"{time_column} < {watermark_ms}").unionByName(
            self.kept(name, rows.schema, time_column, watermark_ms)
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to the named log in the output folder."""
        self._writes.start(
            AppendLog(self.spark, f"{self._output}/{name}").append, rows, self.name
        )

    def append_or_divert(
        self,
        name: str,
        rows: DataFrame,
        flag: str,
        side_name: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Split rows between two logs without caching. Rows with `flag` set are transformed and sent to `side_name`.

        Flagged rows are written twice, so they should be the minority.
        """
        main_log, side_log = (
            AppendLog(self.spark, f"{self._output}/{log_name}")
            for log_name in (name, side_name)
        )

        def append_both() -> None:
            with main_log.append_unflagged(rows, flag, self.name) as flagged:
                side_log.append(transform(flagged), self.name)

        self._writes.start(append_both)

    def append_points(self, name: str, points: DataFrame, points_per_file: int) -> None:
        """Append points as line protocol text files in the named output folder."""
        self._writes.start(
            LineProtocolLog(
                self.spark, f"{self._output}/{name}", points_per_file
            ).append,
            points,
            self.name,
        )

    def commit(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        notes: dict | None = None,
    ) -> None:
        """Append rows to the named versioned table in the output folder."""
        self._writes.start(
            self.table(name, partition_by).append,
            rows,
            parse_batch_progress(self.name),
            notes,
        )

    def merge(
        self,
        name: str,
        rows: DataFrame,
        combine: Callable,
        partition_by: str | None = None,
    ) -> None:
        """Merge rows into the named versioned table. See `VersionedTable.merge`."""

        def merge_and_expire_versions(table: VersionedTable) -> None:
            if (
                table.merge(rows, combine, parse_batch_progress(self.name)).number
                % COMMITS_PER_EXPIRY
                == 0
            ):
                expire_versions(table)

        self._writes.start(merge_and_expire_versions, self.table(name, partition_by))

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self._output}/{name}", partition_by)

    def _cache_inputs(self) -> dict[str, Arrivals]:
        self._cached.append(self._rows.persist())
        first_table, *other_tables = self._tables
        arrival_ts = coalesce(
            first_table.arrival,
            *[f"_{table.name}.{table.arrival}" for table in other_tables],
        )
        stats_by_input = self._rows.groupBy("_input").agg(
            count("*"), F.min(arrival_ts), F.max(arrival_ts)
        )
        return {
            self._tables[index].name: Arrivals(*stats)
            for index, *stats in stats_by_input.collect()
        }

    def _cache_converted(self) -> dict[str, Arrivals]:
        """Cache the converted rows. Arrivals are observed before conversion, so it may drop the arrival column."""
        (table,) = self._tables
        observation = Observation()
        metrics = (
            "count(*) AS count",
            f"min({table.arrival}) AS first_ms",
            f"max({table.arrival}) AS last_ms",
        )
        self._rows = self._rows.observe(observation, *map(expr, metrics))
        self._rows = self.cache(self._convert(self)).selectExpr("*", "0Y AS _input")
        arrivals = Arrivals(**observation.get)
        return {table.name: arrivals} if arrivals.count else {}


def run_micro_batches(
    spark: SparkSession,
    inputs: list[StreamInput],
    process_batch: Callable[[MicroBatch], None],
    output: str,
    checkpoint: str,
    schedule: Schedule,
    holds_rows: bool = False,
    convert: Callable[[MicroBatch], DataFrame] | None = None,
) -> StreamingQuery:
    """Union the input streams and call `process_batch` on every micro-batch.

    When a job that buffers rows (`holds_rows`) is drained, its final batch sees watermarks of `MAX_TIMESTAMP_MS` and
    flushes all of them.

    A single-input job may `convert` each batch before it is cached, so `process_batch` needs no cache of its own.
    Unlike `StreamInput.prepare`, `convert` is replanned for every batch, so it can join tables that change while the
    stream runs.
    """
    tables = [source.table for source in inputs]
    stream = _union_input_streams(spark, inputs, schedule.max_files)

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        state = BatchState(rows.sparkSession, checkpoint, batch_id)
        if not state.is_saved():
            stream_id = json.loads(
                Storage(spark, checkpoint).read_text(f"{checkpoint}/metadata")
            )["id"]
            name = format_batch_name(stream_id, batch_id)
            MicroBatch(
                rows, tables, name, output, state, schedule.arrival_slack_ms, convert
            ).run(process_batch)

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        raise_if_drained(spark, checkpoint)
        for key, value in MICRO_BATCH_SETTINGS.items():
            rows.sparkSession.conf.set(key, value)
        run_batch(rows, batch_id)

    should_drain = holds_rows and schedule.until is RunUntil.DRAINED
    is_single_batch = schedule.max_files is None and not any(
        kafka.is_kafka_url(source.location) for source in inputs
    )
    if should_drain and is_single_batch:
        mark_final_batch(spark, checkpoint)
    query = schedule.start(spark, stream.writeStream.foreachBatch(on_batch), checkpoint)
    if should_drain:
        run_batch(
            empty_frame(spark, stream.schema), mark_final_batch(spark, checkpoint)
        )
        mark_drained(spark, checkpoint)
    return query


def _union_input_streams(
    spark: SparkSession, inputs: list[StreamInput], max_files: int | None
) -> DataFrame:
    """Union the inputs into one stream, with each row's input index in `_input`.

    Nulls also take up cache space, so only the first input keeps top-level columns. Each other input is one struct.
    """
    stream = inputs[0].read(spark, max_files).selectExpr("*", "0Y AS _input")
    for index, source in enumerate(inputs[1:], 1):
        nested = source.read(spark, max_files).selectExpr(
            f"struct(*) AS _{source.table.name}", f"{index}Y AS _input"
        )
        stream = stream.unionByName(nested, allowMissingColumns=True)
    return stream
