"""Shared storage utilities: reliable checkpoints and path operations on any Hadoop file system."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayscope.session import map_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PUBLISHED = "_PUBLISHED"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can reach.

    A temporary folder stands in only for a local session that names none.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stayscope-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so the result survives executor loss.

    Column pruning stops at a checkpoint, so select the required columns first.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_all(
    df: DataFrame, *transforms: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Apply independent transforms to ``df`` and materialize the results concurrently."""
    get_shared_folder(df.sparkSession)
    return map_concurrently(
        df.sparkSession, lambda transform: materialize(transform(df)), transforms
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_folder(spark)}/stayscope-{purpose}-{uuid.uuid4().hex}"


class Location:
    """A path on any file system the session can resolve: local, HDFS or object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def files(self) -> list[str]:
        """Recursively list the URIs of all files at or under this path, including hidden files."""
        uris, pending_paths = [], [self._path]
        while pending_paths:
            for entry in self._files.listStatus(pending_paths.pop()):
                if entry.isDirectory():
                    pending_paths.append(entry.getPath())
                else:
                    uris.append(entry.getPath().toUri().toString())
        return uris

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def rename_to(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is the output of a completed ``staged`` write."""
    return Location(spark, f"{path}/{_PUBLISHED}").exists()


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder that is renamed to ``path`` only if the block succeeds.

    Readers never see partial output, and a failed rerun leaves the previous output in place.
    Replaced output is kept in the same parent folder as ``.<name>-<id>.old``. If ``path`` holds
    data that was not published this way, ``FileExistsError`` is raised to avoid replacing it.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    target = Location(spark, path)
    if target.children() and not is_published(spark, path):
        raise FileExistsError(
            f"{path} is not an earlier result and will not be replaced"
        )
    staging_prefix = posixpath.join(parent, f".{name}-{uuid.uuid4().hex}")
    yield f"{staging_prefix}.new"
    Location(spark, f"{staging_prefix}.new/{_PUBLISHED}").touch()
    if target.exists():
        target.rename_to(Location(spark, f"{staging_prefix}.old"))
    Location(spark, f"{staging_prefix}.new").rename_to(target)
