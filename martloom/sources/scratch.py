"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martloom.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The paths to clean up for each active ``releasing_scratch`` scope, outermost first.
_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "scratch_blocks", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="martloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/martloom/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables and checkpoints created in this scope on exit, even after an exception."""
    cleanup_paths: list[str] = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), cleanup_paths))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for path in cleanup_paths:
            Folder(spark, path).remove()


def _register_for_cleanup(path: str, keep: bool = False) -> None:
    scopes = _scratch_scopes.get()[:-1] if keep else _scratch_scopes.get()
    if scopes:
        scopes[-1].append(path)


def new_scoped_scratch_path(
    spark: SparkSession, prefix: str, keep: bool = False
) -> str:
    """Return a new path cleaned up by the innermost ``releasing_scratch`` scope, or by its parent if ``keep`` is set."""
    path = new_scratch_path(spark, prefix)
    _register_for_cleanup(path, keep)
    return path


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_file.isDefined():
        _register_for_cleanup(checkpoint_file.get())
    return checkpointed_df


def materialize_to_parquet(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back. With ``keep``, it outlives the innermost ``releasing_scratch`` scope.

    Unlike a checkpoint, the result has accurate size statistics, so the optimizer can choose
    broadcast joins downstream, and size estimates do not compound across loop iterations.
    """
    path = new_scoped_scratch_path(df.sparkSession, "table", keep)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
