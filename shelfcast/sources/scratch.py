"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local
from shelfcast.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured for the cluster.

    Only a local session may leave it unset, in which case a temporary directory is used. Either way the SparkContext
    ends up with a checkpoint directory, which MLlib needs to truncate lineage during long fits.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_root(spark)).path


def materialize(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a checkpoint partitioned by the ``by`` columns and return a DataFrame that reads it.

    Unlike an RDD checkpoint, the data is stored as Parquet, so downstream steps can still prune columns and row
    groups. It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    return materialize_with_cleanup(rows.sparkSession, lambda: rows, by)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """:func:`materialize` the result of ``build_fn`` and delete any intermediate checkpoints it created."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_root(spark))
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(temp_dir.discard)
    with scratch_scope():
        return _write_checkpoint(build_fn(), temp_dir, by)


def _write_checkpoint(
    rows: DataFrame, temp_dir: TemporaryFolder, by: Sequence[str] = ()
) -> DataFrame:
    (rows.write.partitionBy(*by) if by else rows.write).parquet(f"{temp_dir.path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the checkpoints materialized within the block so that they do not accumulate."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


@contextmanager
def latest_copy() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant for loop state that deletes each checkpoint once the next is written."""
    temp_dirs: list[TemporaryFolder] = []

    def checkpoint(rows: DataFrame) -> DataFrame:
        temp_dirs.append(
            TemporaryFolder(rows.sparkSession, get_checkpoint_root(rows.sparkSession))
        )
        checkpointed_df = _write_checkpoint(rows, temp_dirs[-1])
        if len(temp_dirs) > 1:
            temp_dirs.pop(0).discard()
        return checkpointed_df

    try:
        yield checkpoint
    finally:
        for temp_dir in temp_dirs:
            temp_dir.discard()
