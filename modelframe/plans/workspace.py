"""The shared working directory for checkpoints, intermediate results and package archives."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframe.sources.files import HadoopDirectory

_PACKAGE_DIR = Path(__file__).parents[1]
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="modelframe-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        str(work_dir)
        if work_dir
        else f"{get_shared_dir(spark)}/modelframe-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it is computed once and survives executor loss.

    Call this before reusing a model's output; otherwise Spark reruns the model for each use.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_if_nondeterministic(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its plan has model calls or randomness, so repeated reads agree."""
    is_deterministic = df._jdf.queryExecution().analyzed().deterministic()
    return df if is_deterministic else materialize(df)


def mark_nondeterministic(df: DataFrame) -> DataFrame:
    """Mark ``df`` as nondeterministic so ``materialize_if_nondeterministic`` checkpoints it."""
    return df.filter(F.spark_partition_id() >= 0)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and lower the Arrow batch size unless the session already sets it.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(
            {*_PACKAGE_DIR.rglob("*.py")} - {*_PACKAGE_DIR.rglob("*_sql.py")}
        ):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    work_dir = HadoopDirectory(spark, resolve_work_dir(spark))
    archive_name = f"modelframe-{uuid.uuid4().hex}.zip"
    work_dir.publish(archive_name, buffer.getvalue())
    sc.addPyFile(work_dir.uri(archive_name))
    _shipped_app_ids.add(sc.applicationId)
