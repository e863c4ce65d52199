"""Working folders that every executor can reach, under the session's `spark.checkpoint.dir`."""

import atexit
import contextlib
import tempfile
from collections.abc import Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from millwatch.sources.sizes import is_small
from millwatch.sources.storage import Storage

_register_cleanup = ContextVar("call_when_done", default=atexit.register)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new path in shared storage, deleted when the enclosing `scratch_scope` ends or else at program exit."""
    root = _shared_root(spark)
    storage = Storage(spark, root)
    folder = storage.new_path(root, f"millwatch-{purpose}-")
    _register_cleanup.get()(_remove_folder, storage, folder)
    return folder


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, for long-running jobs. DataFrames reading them become invalid."""
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(
            _register_cleanup.reset, _register_cleanup.set(cleanup.callback)
        )
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, truncating its lineage in a way that survives executor loss."""
    return write_and_read(rows, create_scratch_folder(rows.sparkSession, "step"))


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for repeated reads, unless its input is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _remove_folder(storage: Storage, folder: str) -> None:
    with contextlib.suppress(Py4JError, ConnectionError):
        storage.remove_own(folder)
