"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local
from tillbook.sources.filesystem import ManagedFolder, literal

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_roots: dict[str, ManagedFolder] = {}
_roots_lock = threading.Lock()
_temporaries: ContextVar[str | None] = ContextVar("temporaries", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on application exit."""
    return f"{_application_folder(spark)}/{uuid.uuid4().hex}"


def _application_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    with _roots_lock:
        if shared_dir not in _roots:
            _roots[shared_dir] = ManagedFolder(spark, shared_dir, "tillbook")
            _roots[shared_dir].remove_at_exit()
    return _roots[shared_dir].path


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder for large intermediate tables and delete it on context exit."""
    folder = ManagedFolder(spark, _application_folder(spark), "work")
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def temporaries(spark: SparkSession) -> Iterator[str]:
    """Yield a workspace that is also the default folder for tables materialized in this context."""
    with workspace(spark) as folder:
        token = _temporaries.set(folder)
        try:
            yield folder
        finally:
            _temporaries.reset(token)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its unordered result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        result_folder = _default_folder(spark)
        with temporaries(spark):
            return materialize(job(spark, *args, **kwargs), result_folder)

    return wrapper


def _default_folder(spark: SparkSession) -> str:
    return _temporaries.get() or _application_folder(spark)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as it finishes.

    Spark otherwise waits for garbage collection, so a chain of materialized steps needs disk space
    for all of their shuffle files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(
    rows: DataFrame, folder: str | None = None, dense: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch space or ``folder`` and read them back, truncating the lineage.

    Unlike ``checkpoint()``, a Parquet table supports column pruning and gives Spark accurate size
    statistics for choosing between broadcast and shuffle joins. ``dense`` enables stronger (zstd)
    compression, for tables that are as large as the job's entire input.
    """
    spark = rows.sparkSession
    path = f"{folder or _default_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd" if dense else None)
    return spark.read.schema(rows.schema).parquet(literal(path))


class IterationCheckpoint:
    """Checkpoints the state after each iteration and deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _default_folder(spark)
        self._folder: ManagedFolder | None = None

    def store(self, state: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, ManagedFolder(
            self._spark, self._parent, "pass"
        )
        checkpointed_state = materialize(state, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_state
