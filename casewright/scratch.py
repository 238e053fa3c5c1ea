"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from casewright.filesystem import HadoopDirectory

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casewright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_root(spark)}/casewright/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder(HadoopDirectory):
    """A temporary folder that is deleted when the application exits, or earlier by calling ``discard``.

    The path is generated rather than passed in, so only data written by this run can be deleted.
    """

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "scratch")
        super().__init__(spark, self.path)
        self.create()
        self._system.deleteOnExit(self._path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the folder as Parquet and return a DataFrame that reads it back.

        The upstream shuffle files are never read again, so they are cleaned up as soon as the write completes.
        """
        conf = df.sparkSession.conf
        cleanup_was_enabled = conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.mode("append").parquet(self.path)
        finally:
            if not cleanup_was_enabled:
                conf.set(SHUFFLE_CLEANUP_SETTING, "false")
        return df.sparkSession.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized within the block on exit. Use for work that persists its results elsewhere."""
    folders = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def scoped_folder(spark: SparkSession) -> ScratchFolder:
    """Create a folder that is deleted when the innermost ``scratch_scope`` exits, or at application exit if none."""
    folder = ScratchFolder(spark)
    if (folders := _scope.get()) is not None:
        folders.append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike a cache, a written table survives executor loss and gives downstream joins exact size statistics.
    """
    return scoped_folder(df.sparkSession).store(df)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the ``with`` block exits, as long-running streams require."""
    folder = ScratchFolder(df.sparkSession)
    try:
        yield folder.store(df)
    finally:
        folder.discard()


class Workspace:
    """Context manager that tracks a computation's intermediate tables and deletes any that remain on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df``, then delete ``replacing`` if given, an earlier table that must not be read again."""
        folder = ScratchFolder(df.sparkSession)
        materialized_df = folder.store(df)
        self._folders[materialized_df] = folder
        if replacing is not None:
            self.discard(replacing)
        return materialized_df

    def discard(self, *dfs: DataFrame) -> None:
        for df in dfs:
            self._folders.pop(df).discard()
