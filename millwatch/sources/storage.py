"""Hadoop file system operations that Spark's readers and writers do not provide.

Output is published by renaming it, so the file system must support atomic renames, as for streaming checkpoints.
Nothing is ever overwritten, and `remove_own` is the only place where the library deletes anything.
"""

import os
import threading
import uuid
from collections import OrderedDict

from pyspark.sql import SparkSession

# Streams create paths indefinitely, so tracking is capped. Evicting the oldest only means they are not deleted.
MAX_REMEMBERED_PATHS = 100_000

_created_paths: OrderedDict[str, None] = OrderedDict()
_publish_lock = threading.Lock()


class Storage:
    """A wrapper around the Hadoop file system for a location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and without dot segments or repeated slashes."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """List a directory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modified_ms(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def usage(self, path: str) -> tuple[int, int]:
        """Return the count and total size in bytes of the non-hidden files at a path."""
        sizes = [
            status.getLen()
            for status in self._fs.listStatus(self._path(path))
            if status.isFile() and not status.getPath().getName().startswith(("_", "."))
        ]
        return len(sizes), sum(sizes)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_path(self, parent: str, prefix: str) -> str:
        """Generate a unique path under `parent` and record it as safe for this process to delete."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        _record_created_path(path)
        return path

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a text file if absent. Only one concurrent writer succeeds; the others get False."""
        temp_path = self.new_path(path.rpartition("/")[0], "_draft-")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        ok = (
            self._link(temp_path, path)
            if self._fs.getUri().getScheme() == "file"
            else self.publish(temp_path, path)
        )
        self.remove_own(temp_path)
        return ok

    def publish(self, staging_path: str, target_path: str) -> bool:
        """Rename staged output to its final path. Return False if the target already exists."""
        destination = self._path(target_path)
        self._fs.mkdirs(destination.getParent())
        with _publish_lock:
            renamed = not self._fs.exists(destination) and self._fs.rename(
                self._path(staging_path), destination
            )
        if not renamed and not self._fs.exists(destination):
            raise OSError(f"could not rename {staging_path} to {target_path}")
        if renamed and self.is_own(staging_path):
            _created_paths.pop(staging_path, None)
            _record_created_path(target_path)
        return renamed

    def is_own(self, path: str) -> bool:
        """Return whether this process created the path or one of its ancestors."""
        parts = path.split("/")
        ancestors = (
            "/".join(parts[:depth])
            for depth in range(len(parts), 0, -1)
            if ".." not in parts[depth:]
        )
        return any(ancestor in _created_paths for ancestor in ancestors)

    def remove_own(self, path: str) -> bool:
        """Delete a path if this process created it. Otherwise leave it in place and return False."""
        if not self.is_own(path):
            return False
        self._fs.delete(self._path(path), True)
        _created_paths.pop(path, None)
        return True

    def _link(self, temp_path: str, target_path: str) -> bool:
        """Publish via a hard link, which fails if the target exists; a POSIX rename would silently overwrite it."""
        try:
            os.link(
                self._path(temp_path).toUri().getPath(),
                self._path(target_path).toUri().getPath(),
            )
        except FileExistsError:
            return False
        _record_created_path(target_path)
        return True


def _record_created_path(path: str) -> None:
    _created_paths[path] = None
    if len(_created_paths) > MAX_REMEMBERED_PATHS:
        _created_paths.popitem(last=False)
