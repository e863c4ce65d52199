"""Append-only sinks: plain Parquet or text directories written in atomic, named batches."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from millwatch.constants import POINTS_PER_BULK_FILE
from millwatch.session import unsorted_writes
from millwatch.sources.storage import Storage
from millwatch.sources.tables import empty_frame


def format_batch_name(writer: str, batch_id: int) -> str:
    return f"{writer}-{batch_id:010d}"


def parse_batch_progress(batch_name: str) -> dict[str, int]:
    """Parse a batch name into the `{writer: batch_id}` mapping that versioned tables use to track progress."""
    writer, _, batch_id = batch_name.rpartition("-")
    return {writer: int(batch_id)}


class AppendLog:
    """A Parquet directory with one `batch=<name>` subdirectory per append.

    Appends are atomic and idempotent: appending an existing batch name is a no-op, so retrying a batch after a
    failure neither loses nor duplicates rows. Any Spark job can read the log as a batch or streaming source.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._storage = Storage(spark, location)

    def batches(self) -> list[str]:
        return [
            name.removeprefix("batch=") for name in self._storage.names(self.location)
        ]

    def next_batch(self) -> str:
        """Return the next batch name, assuming a single writer that numbers its batches sequentially."""
        return format_batch_name("run", len(self.batches()))

    def append(self, df: DataFrame, batch_name: str) -> None:
        if self._storage.exists(self._folder(batch_name)):
            return
        staging_path = self._storage.new_path(self.location, "_staged-")
        try:
            self._write(df, staging_path)
            self._storage.publish(staging_path, self._folder(batch_name))
        finally:
            self._storage.remove_own(staging_path)

    @contextlib.contextmanager
    def append_unflagged(
        self, df: DataFrame, flag_col: str, batch_name: str
    ) -> Iterator[DataFrame]:
        """Append the rows where `flag_col` is false and yield the flagged rows, readable only inside the block.

        The input is computed once. `flag_col` must be a non-null boolean column and is dropped from both outputs.
        """
        schema = df.drop(flag_col).schema
        empty_df = empty_frame(self.spark, schema)
        staging_path = self._storage.new_path(self.location, "_staged-")
        unflagged = f"{staging_path}/{flag_col}=false"
        flagged = f"{staging_path}/{flag_col}=true"
        try:
            with unsorted_writes(df.sparkSession):
                df.write.partitionBy(flag_col).parquet(staging_path)
            if self._storage.exists(unflagged):
                self._storage.publish(unflagged, self._folder(batch_name))
            else:
                self.append(empty_df, batch_name)
            yield (
                self.spark.read.schema(schema).parquet(flagged)
                if self._storage.exists(flagged)
                else empty_df
            )
        finally:
            self._storage.remove_own(staging_path)

    def read(self, *batch_names: str) -> DataFrame:
        """Read the given batches, or the entire log if none are given."""
        paths = [self._folder(batch_name) for batch_name in batch_names] or [
            self.location
        ]
        return self._read(paths)

    def _folder(self, batch_name: str) -> str:
        return f"{self.location}/batch={batch_name}"

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths, recursiveFileLookup=True)


class LineProtocolLog(AppendLog):
    """An append-only log of line-protocol text for the hot store, with at most `points_per_file` lines per file."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        points_per_file: int = POINTS_PER_BULK_FILE,
    ):
        super().__init__(spark, location)
        self._points_per_file = points_per_file

    def _write(self, df: DataFrame, path: str) -> None:
        df.select("line").write.option("maxRecordsPerFile", self._points_per_file).text(
            path
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.text(paths, recursiveFileLookup=True).toDF("line")
