"""Fingerprint archives so that a target table can detect which ones it has already merged."""

import hashlib

from millwatch.schemas import READINGS
from millwatch.sources.storage import Storage
from millwatch.sources.tables import table_path
from millwatch.sources.versioned import VersionedTable


class LoadChangedError(RuntimeError):
    """An archive's files changed after it was merged, so it cannot safely be skipped or merged again."""


def get_load_name(data_dir: str, target: VersionedTable) -> str:
    """Return a deterministic load name for a directory's readings, based on their qualified path and file listing."""
    path = table_path(data_dir, READINGS)
    path_hash = hashlib.sha256(
        Storage(target.spark, path).qualified(path).encode()
    ).hexdigest()[:24]
    files_df = target.spark.read.format("binaryFile").load(
        path, recursiveFileLookup=True
    )
    load_name = f"archive-{path_hash}-{files_df.selectExpr('hex(bit_xor(xxhash64(path, length)))').first()[0]}"
    if any(
        merged_load.startswith(f"archive-{path_hash}-") and merged_load != load_name
        for merged_load in target.latest().progress
    ):
        raise LoadChangedError(
            f"{path} has changed since {target.location} took it; give new files a folder of their own"
        )
    return load_name
