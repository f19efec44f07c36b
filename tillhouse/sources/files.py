"""Path utilities and scratch storage for the cluster's shared file system."""

from __future__ import annotations

import logging
import os
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

type Location = str | os.PathLike[str]

_scratch_dir: ContextVar[SharedPath | None] = ContextVar("scratch", default=None)

# URIs published by this run. Output published by other runs is never deleted.
_published: set[str] = set()


class SharedPath:
    """A file or folder on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, uri: Location) -> None:
        self.spark = spark
        self.uri = os.fspath(uri).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this URI."""
        path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if this is not a folder."""
        fs, path = self._resolve()
        if not fs.isDirectory(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_and_time(self) -> tuple[int, int]:
        """Return the file size in bytes and the modification time in epoch milliseconds."""
        fs, path = self._resolve()
        status = fs.getFileStatus(path)
        return status.getLen(), status.getModificationTime()

    def first_line(self) -> str:
        """Return the first non-empty line of a text file, or an empty string if there is none."""
        fs, path = self._resolve()
        stream_reader = self._java("java.io.InputStreamReader")(fs.open(path), "UTF-8")
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            return next(filter(None, iter(reader.readLine, None)), "")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion on exit. Intended for scratch data written by this application."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def publish_as(self, target: SharedPath) -> None:
        """Atomically rename completed output to ``target``, failing if it already exists."""
        self.move_to(target)
        _published.add(target.uri)

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file."""
        with SharedPath(
            self.spark, self.uri.rpartition("/")[0]
        ).draft() as staging_path:
            staging_path.write_bytes(text.encode())
            staging_path.publish_as(self)

    def move_to(self, target: SharedPath) -> None:
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.uri)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self.uri} to {target.uri}")
        _published.discard(self.uri)

    def remove_if_own(self) -> bool:
        """Delete this path if this run published it or its direct parent; otherwise return False."""
        if _published.isdisjoint((self.uri, self.uri.rpartition("/")[0])):
            return False
        fs, path = self._resolve()
        _published.discard(self.uri)
        return fs.delete(path, True)

    def new_partitions(self, target: SharedPath) -> list[tuple[str, SharedPath]]:
        """Return the value and folder of each ``column=value`` partition whose value is not an entry in ``target``."""
        existing_names = set(target.names())
        partitions = ((name.partition("=")[2], self / name) for name in self.names())
        return [
            (value, folder)
            for value, folder in partitions
            if value not in existing_names
        ]

    @contextmanager
    def draft(self) -> Iterator[SharedPath]:
        """Yield a new hidden staging path under this folder, and delete any unpublished content on exit."""
        staging_dir = self / f"_draft-{uuid4().hex}"
        try:
            yield staging_dir
        finally:
            fs, path = staging_dir._resolve()
            fs.delete(path, True)


def expire(superseded_paths: Iterable[SharedPath]) -> list[str]:
    """Delete superseded output written by this run, and return the remaining URIs for the store's retention job."""
    return [path.uri for path in superseded_paths if not path.remove_if_own()]


def get_checkpoint_root(spark: SparkSession) -> SharedPath:
    """Return the configured shared checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def resolve_output_folder(spark: SparkSession, out_dir: Location | None) -> SharedPath:
    """Return ``out_dir`` or, if it is None (a trial run), a new folder under the checkpoint root."""
    if out_dir is not None:
        return SharedPath(spark, out_dir)
    folder = get_checkpoint_root(spark) / f"tillhouse-run-{uuid4().hex}"
    log.info("no output folder was given; writing to %s", folder.uri)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` created inside the block."""
    with get_checkpoint_root(spark).draft() as folder:
        token = _scratch_dir.set(folder)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write the DataFrame to Parquet under the checkpoint root and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss, truncates lineage, and gives the planner accurate size stats.
    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if ``lasting`` is set or
    no scope is active.
    """
    spark = df.sparkSession
    scope_dir = None if lasting else _scratch_dir.get()
    folder = (
        scope_dir or get_checkpoint_root(spark)
    ) / f"tillhouse-scratch-{uuid4().hex}"
    df.write.parquet(folder.uri)
    if scope_dir is None:
        folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.uri)
