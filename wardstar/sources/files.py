"""Folder operations on any Hadoop-compatible file system, and scratch space on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Parquet options for ID-heavy tables, which Snappy compresses poorly.
ZSTD_OPTIONS = {"compression": "zstd"}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)

# Larger JVM responses are split into two packets, and the second waits about 40 ms for a TCP ACK.
_BYTES_PER_CALL = 6000

# A rename on a local file system overwrites its target, so the existence check and rename must be atomic.
_rename_lock = Lock()

# Folders created by `Folder.new_subfolder` in this process. `Folder.remove_own` only deletes these.
_created_folders: set[str] = set()


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._uri = self._fs.makeQualified(root).toString()

    def uri(self, *parts: str) -> str:
        return "/".join([self._uri, *parts])

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._path_class(self.uri(subfolder))
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_class(self.uri(name)))
        try:
            return b"".join(
                iter(lambda: bytes(stream.readNBytes(_BYTES_PER_CALL)), b"")
            ).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._path_class(self.uri(temp_name)), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raises `FileExistsError` if the target already exists."""
        target = self._path_class(self.uri(new_name))
        self._fs.mkdirs(target.getParent())
        with _rename_lock:
            if self._fs.exists(target) or not self._fs.rename(
                self._path_class(self.uri(name)), target
            ):
                raise FileExistsError(self.uri(new_name))

    def new_subfolder(self, parent: str, prefix: str) -> str:
        """Create a randomly named subfolder that `remove_own` can later delete, and return its name."""
        name = f"{prefix}{uuid.uuid4().hex[:12]}"
        self._fs.mkdirs(self._path_class(self.uri(parent, name)))
        _created_folders.add(self.uri(parent, name))
        return name

    def remove_own(self, parent: str, name: str) -> int:
        """Delete a folder or a path inside it, only if this process created the folder. Returns the bytes freed."""
        if self.uri(parent, name.partition("/")[0]) not in _created_folders:
            return 0
        path = self._path_class(self.uri(parent, name))
        size_bytes = self._fs.getContentSummary(path).getLength()
        self._fs.delete(path, True)
        return size_bytes

    def temporary_subfolder(self, label: str) -> str:
        """Create a randomly named subfolder that is deleted when its `scratch_scope` or the application exits."""
        uri = self.uri(f"wardstar-{label}-{uuid.uuid4().hex}")
        path = self._path_class(uri)
        self._fs.mkdirs(path)
        if exit_stack := _cleanup_stack.get():
            exit_stack.callback(self._fs.delete, path, True)
        else:
            self._fs.deleteOnExit(path)
        return uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder for this application's working data, inside the cluster's `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardstar-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).temporary_subfolder(label)


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and lets downstream reads
    benefit from column pruning.
    """
    return append_to_scratch(
        create_scratch_folder(rows.sparkSession, label), rows, **options
    )


def append_to_scratch(folder: str, rows: DataFrame, **options: str) -> DataFrame:
    """Append rows to a scratch folder and return its full contents. The folder may outlive the rows' scope."""
    rows.write.options(**options).mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
