"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

No finished step is kept on an executor alone, so losing one costs only part of the current step.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from halfstar.sources import files

_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Rows can be several megabytes, so keep row groups small and check their size from the first row.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Number of candidate labels to try per bucket, to find one that Spark hashes to that bucket.
_LABELS_PER_BUCKET = 64

_settings_lock = threading.Lock()
_running_steps: Counter[SparkSession] = Counter()
_own_settings: dict[SparkSession, dict[str, str]] = {}
_setup_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, falling back to a temporary directory in local mode."""
    context = spark.sparkContext
    with _setup_lock:
        scratch_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if scratch_dir is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="halfstar-")
            atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    path = files.join(get_scratch_root(spark), f"halfstar-{purpose}-{uuid.uuid4().hex}")
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within this context on exit.

    DataFrames built inside the context are invalid after it exits, so write them out first.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            files.remove(spark, path)


def freeze(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a reliable checkpoint. The low startup cost suits aggregates."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet in the scratch directory.

    Use this for row-level data, where later reads benefit from column pruning. Also use it in long
    loops: a checkpoint inherits the size estimate of its upstream joins, and these estimates
    multiply across iterations until the numbers are so large that query planning stalls.
    """
    return _write(frame, new_scratch_path(frame.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch and shuffle files."""
    path = new_scratch_path(spark, "rows")
    with step_settings(spark), scratch_scope(spark):
        return _write(compute(), path)


class ScratchTable:
    """A scratch table that keeps only the latest result, so disk usage stays bounded in a loop."""

    def __init__(self):
        self.rows: DataFrame | None = None
        self._path: str | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` as `rows`, then delete its shuffle files and the previous result."""
        path = new_scratch_path(frame.sparkSession, "rows")
        with step_settings(frame.sparkSession):
            stored_df = _write(frame, path)
        self.clear()
        self.rows, self._path = stored_df, path
        return stored_df

    def clear(self) -> None:
        """Delete the stored rows, if any."""
        if self.rows is not None:
            files.remove(self.rows.sparkSession, self._path)
        self.rows = self._path = None


class BucketedScratchTable(AbstractContextManager):
    """A scratch table of `n` blocks that can be cogrouped repeatedly without being shuffled.

    It is stored as a bucketed table in the scratch directory, with one bucket per `block` value.
    """

    def __init__(self, spark: SparkSession, n: int):
        self.n, self.rows = n, None
        self._spark = spark
        self._name = f"halfstar_blocks_{uuid.uuid4().hex}"
        self._path = new_scratch_path(spark, "blocks")
        candidates_df = spark.range(0, n * _LABELS_PER_BUCKET, 1, 1).selectExpr(
            "int(id) AS label"
        )
        labels_df = candidates_df.groupBy(pmod(F.hash("label"), lit(n))).agg(
            F.min("label")
        )
        self._labels = sorted(label for _, label in labels_df.collect())

    def block_of(self, key: str, salt: str) -> Column:
        """Assign each row a `block` by hashing `key`. Salted keys span consecutive blocks."""
        n = len(self._labels)
        block_index = expr(f"int((pmod(xxhash64({key}), {n}) + {salt}) % {n})")
        return expr(f"array({', '.join(map(str, self._labels))})")[block_index].alias(
            "block"
        )

    def gather(self, frame: DataFrame) -> GroupedData:
        """Group `frame` by `block`, with one partition per block."""
        return frame.repartition(self.n, "block").groupBy("block")

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` as `rows`, then delete its shuffle files."""
        writer = frame.write.format("parquet").options(**WRITE_OPTIONS, path=self._path)
        with step_settings(self._spark):
            writer.bucketBy(self.n, "block").saveAsTable(self._name)
        self.rows = self._spark.table(self._name)
        return self.rows

    def beside(self, frame: DataFrame, *excluded_cols: str) -> PandasCogroupedOps:
        """Cogroup the stored rows, minus `excluded_cols`, with `frame` by `block`."""
        return (
            self.rows.drop(*excluded_cols).groupBy("block").cogroup(self.gather(frame))
        )

    def __exit__(self, *error) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        files.remove(self._spark, self._path)
        self.rows = None


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `_STEP_SETTINGS`, restoring the session config when its last concurrent step exits."""
    with _settings_lock:
        if not _running_steps[spark]:
            _own_settings[spark] = _swap_settings(spark, _STEP_SETTINGS)
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                _swap_settings(spark, _own_settings.pop(spark))


def _swap_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return previous_settings


def _write(frame: DataFrame, path: str) -> DataFrame:
    frame.write.options(**WRITE_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
