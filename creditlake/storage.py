"""Hadoop file system operations and the cluster's shared scratch space."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditlake.session import session_defaults

# Shuffle files are no longer needed once the table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Storage:
    """Wraps the Hadoop file system for `root`, using the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def total_bytes(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a scratch folder created by the caller."""
        self._fs.delete(self._path(folder), True)

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives any of them: `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="creditlake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    root = get_shared_folder(spark)
    return Storage(spark, root).qualified(f"{root}/creditlake-{uuid.uuid4().hex}")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so that executor loss cannot change its contents."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like `checkpoint_dataframe`, but writes compressed Parquet, which suits large results and column pruning."""
    spark = df.sparkSession
    folder = folder or new_shared_path(spark)
    with session_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialise_as_parquet` wrapper that writes to a new temporary folder, which is deleted on exit."""
    folder = new_shared_path(spark)
    try:
        yield lambda df: materialise_as_parquet(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        Storage(spark, folder).remove(folder)
