"""Scans of the registers, tariffs, geometry layers and roads under fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake import schemas
from landtake.jvm import register_geometry_functions
from landtake.sources.catalogue import current


def read_register(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads one register or tariff table with its declared schema; nothing is trimmed or cast."""
    return spark.read.schema(schemas.TABLES[table]).format(fmt).load(path)


def files_digest(spark: SparkSession, path: str) -> str:
    """Stands for the names, sizes and times of all files under a path; their contents aren't read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place)
    if status.isFile():
        return f"{status.getLen()}-{status.getModificationTime()}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(mark)).first()
    return "-".join(str(v) for v in row)


@dataclass
class Inputs:
    """The eleven input tables of an assessment, read lazily from one folder.

    ``home`` is where tables derived from them are stored, if anywhere.
    """

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    home: str | None = None
    _cache: dict[str, DataFrame | None] = field(default_factory=dict)

    def path(self, name: str) -> str:
        suffix = f".{self.fmt}" if self.fmt in ("parquet", "orc", "json", "csv") else ""
        return f"{self.base.rstrip('/')}/{name}{suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_register(self.spark, name, self.path(name), self.fmt)
        return self._cache[name]

    def derived(self, stored: str, source: str) -> DataFrame | None:
        """The stored table of this name, if it was made from the source table's present files."""
        if self.home is None:
            return None
        if stored not in self._cache:
            version = current(self.spark, self.home).get(stored)
            fresh = version is not None and version.made_from == files_digest(self.spark, self.path(source))
            self._cache[stored] = self.spark.read.parquet(version.path) if fresh else None
        return self._cache[stored]

    def outlines(self, layer: str) -> DataFrame:
        """A layer for spatial joins: as stored with boxes where that is up to date, else the plain rows."""
        stored = self.derived(f"{layer}_boxed", layer)
        return self.table(layer) if stored is None else stored

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        return self.table(name)


def load_inputs(spark: SparkSession, base: str, fmt: str = "parquet", home: str | None = None) -> Inputs:
    """Binds the input folder; each table is read on first use under its fixed schema.

    With a ``home``, ledgers read the boxed layers and road buffers stored there, as long as these match the inputs.
    """
    register_geometry_functions(spark)
    return Inputs(spark, base, fmt, home)


def from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Inputs:
    """Wraps DataFrames already in hand (tests, streams, database copies) as inputs."""
    register_geometry_functions(spark)
    inputs = Inputs(spark, "")
    for name, df in frames.items():
        inputs._cache[name] = df.select(*[f.name for f in schemas.TABLES[name].fields])
    return inputs
