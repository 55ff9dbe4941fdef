"""Run folders: every assessment writes into a new folder and is marked complete last.

A run folder holds one sub-folder per output. ``_STARTED`` is written first and ``_COMPLETE``
(with the row count of every output) only after all outputs are written, both as small JSON
datasets through Spark, so they work on any file system Spark can write. Readers only ever use
complete runs; a stopped run is simply never marked and is ignored by later runs, which never
touch it, and a complete run is never rewritten.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

STARTED = "_STARTED"
COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Run:
    root: str
    run_id: str

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def new_run(spark: SparkSession, root: str, label: str = "") -> Run:
    """Creates a fresh run folder (a sortable time stamp plus a random suffix) and marks it started."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    run = Run(root, f"run-{stamp}-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([(run.run_id, label, stamp)], "run_id string, label string, started string") \
        .coalesce(1).write.mode("errorifexists").json(run.path(STARTED))
    return run


def mark_complete(spark: SparkSession, run: Run, counts: dict[str, int]) -> None:
    """Writes the completion marker with the row count of each output."""
    rows = [(run.run_id, name, int(n)) for name, n in counts.items()]
    spark.createDataFrame(rows, "run_id string, output string, rows long") \
        .coalesce(1).write.mode("errorifexists").json(run.path(COMPLETE))


def _markers(spark: SparkSession, root: str, marker: str) -> DataFrame | None:
    try:
        return spark.read.json(f"{root.rstrip('/')}/*/{marker}")
    except AnalysisException:
        return None


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """Run ids under ``root`` that were marked complete, oldest first."""
    m = _markers(spark, root, COMPLETE)
    if m is None:
        return []
    return sorted(r[0] for r in m.select("run_id").distinct().collect())


def incomplete_runs(spark: SparkSession, root: str) -> list[str]:
    """Run ids that were started but never marked complete (stopped or still running)."""
    started = _markers(spark, root, STARTED)
    if started is None:
        return []
    done = set(complete_runs(spark, root))
    return sorted(r[0] for r in started.select("run_id").distinct().collect() if r[0] not in done)


def latest_complete(spark: SparkSession, root: str) -> Run | None:
    runs = complete_runs(spark, root)
    return Run(root, runs[-1]) if runs else None


def manifest(spark: SparkSession, run: Run) -> DataFrame:
    """The (output, rows) manifest of a complete run."""
    return spark.read.schema("run_id string, output string, rows long").json(run.path(COMPLETE)).select("output", "rows")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes an output into its own fresh folder of a run; an existing folder is an error."""
    df.write.mode("errorifexists").format(fmt).save(path)


def count_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    return spark.read.format(fmt).load(path).count()
