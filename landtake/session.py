"""Where a session keeps shared intermediate and output data."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _shared_root(spark: SparkSession) -> str:
    """A folder that every executor reaches: the checkpoint folder, or a local session's warehouse folder.

    On a cluster the warehouse could be each machine's own disk, so a missing checkpoint folder is an error there.
    """
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for stored tables and run folders: ``landtake.output.dir`` if set, else a shared folder.

    The shared folder is the one that ``spark.checkpoint.dir`` names, so later sessions find the tables again;
    a session's own checkpoint folder lies under it and has a new name every time.
    """
    configured = spark.conf.get("landtake.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or _shared_root(spark)).rstrip('/')}/landtake"


def work_folder(spark: SparkSession) -> str:
    """Folder for intermediate tables."""
    return f"{_shared_root(spark)}/landtake-work"


def save_work(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new compressed table in the work folder and returns it as read back."""
    path = f"{work_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` reliably: a checkpoint in the shared folder, else a written table."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        shared = checkpoint_dir(spark)
        if not shared:
            return save_work(df)
        spark.sparkContext.setCheckpointDir(shared)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the session's Python workers, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="landtake-")) / "landtake-package.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent).as_posix())
    context.addPyFile(str(target))
    _SHIPPED.add(context.applicationId)
