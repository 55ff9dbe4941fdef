"""Stored tables with one current version each, replaced together or not at all.

A home is a folder of tables. Every write makes new version folders; a small record, written last, then
names the current version of every table in the home. Readers go by the newest whole record, so they see
all tables of a publication or none, and a stopped one leaves everything as it was. Records are numbered
and created only if their number is free: of two writers that finish together, the second starts from
the record of the first.

Old versions stay readable for queries that still use them. ``superseded`` lists them for whoever keeps
the storage; nothing here deletes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RECORDS = "_records"


@dataclass(frozen=True)
class Version:
    path: str
    rows: int | None
    made_from: str | None = None


class SmallFiles:
    """The few file system calls that small records in one folder need, on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.java = spark.sparkContext._jvm
        self.folder = self.path(folder)
        self.system = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.java.org.apache.hadoop.fs.Path(name)

    def names(self) -> list[str]:
        return [s.getPath().getName() for s in self.system.listStatus(self.folder)] if self.system.exists(self.folder) else []

    def read(self, name: str) -> str:
        stream = self.system.open(self.path(f"{self.folder}/{name}"))
        try:
            return self.java.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Writes a new file; False if there is one of this name."""
        path = self.path(f"{self.folder}/{name}")
        try:
            stream = self.system.create(path, False)
        except Py4JJavaError:
            if self.system.exists(path):
                return False
            raise
        stream.write(bytearray(text.encode()))
        stream.close()
        return True


def _newest(files: SmallFiles) -> tuple[int, dict[str, Version]]:
    """Number of the last record and the tables of the last whole one."""
    numbers = sorted((int(n.removesuffix(".json")) for n in files.names() if n.endswith(".json") and n[0] != "."), reverse=True)
    for number in numbers:
        try:
            tables = json.loads(files.read(f"{number:012d}.json"))
        except ValueError:  # still being written, or its writer was stopped
            continue
        return numbers[0], {name: Version(**v) for name, v in tables.items()}
    return (numbers[0] if numbers else 0), {}


def current(spark: SparkSession, home: str) -> dict[str, Version]:
    """The current version of every table in the home."""
    return _newest(SmallFiles(spark, f"{home.rstrip('/')}/{RECORDS}"))[1]


def read_table(spark: SparkSession, home: str, name: str) -> DataFrame | None:
    """The current version of a stored table, or None if it was never published."""
    version = current(spark, home).get(name)
    return None if version is None else spark.read.parquet(version.path)


class Publication:
    """New versions of some tables, which become current together when the block ends without an error.

    ``with Publication(spark, home) as new: ledger = new.write("field_ledger", df)``
    """

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home.rstrip("/")
        self.version = uuid.uuid4().hex
        self.before = current(spark, home)
        self.tables: dict[str, Version] = {}

    def folder(self, name: str) -> str:
        """A new version folder, for outputs that are no Parquet table; the caller writes into it."""
        path = f"{self.home}/{name}/{self.version}"
        self.tables[name] = Version(path, None)
        return path

    def write(self, name: str, df: DataFrame, made_from: str | None = None) -> DataFrame:
        """Writes a new version of a table, counting its rows on the way, and returns it as read back.

        ``made_from`` tells what it was derived from, for readers that use it only while that is unchanged.
        """
        path, seen = f"{self.home}/{name}/{self.version}", Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.tables[name] = Version(path, seen.get.get("rows", 0), made_from)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Publication:
        return self

    def __exit__(self, kind, *_) -> None:
        if kind is not None:
            return
        files = SmallFiles(self.spark, f"{self.home}/{RECORDS}")
        while True:
            number, tables = _newest(files)
            tables |= self.tables
            if files.create(f"{number + 1:012d}.json", json.dumps({name: asdict(v) for name, v in tables.items()})):
                return


def replace_table(spark: SparkSession, df: DataFrame, home: str, name: str, made_from: str | None = None) -> DataFrame:
    """Replaces one stored table whole and returns it as read back."""
    with Publication(spark, home) as new:
        return new.write(name, df, made_from)


def superseded(spark: SparkSession, home: str) -> list[str]:
    """Version folders that an earlier record names and the current one doesn't, oldest first."""
    files = SmallFiles(spark, f"{home.rstrip('/')}/{RECORDS}")
    used, old = {v.path for v in _newest(files)[1].values()}, []
    for name in sorted(n for n in files.names() if n.endswith(".json") and n[0] != "."):
        try:
            paths = [v["path"] for v in json.loads(files.read(name)).values()]
        except ValueError:
            continue
        old += [p for p in paths if p not in used and p not in old]
    return old
