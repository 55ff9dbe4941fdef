"""Builds and registers the JTS-backed geometry SQL functions.

Spark already ships the JTS Topology Suite on its classpath. The Java source beside this file
wraps the few JTS calls the pipelines need (decode, buffer, intersects, union, intersection,
area, distance) as Spark Java UDFs over WKB, so all geometry math runs inside the JVM executors
with no Python round trip. The jar is compiled once per source version with the JDK's `javac`
and attached to a live session with ``ADD JAR``, which also ships it to every executor.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import subprocess
import tempfile
import threading
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_HERE = Path(__file__).resolve().parent
_SOURCE = _HERE / "GeometryFunctions.java"
_CLASS = "landtake.geom.GeometryFunctions"
_LOCK = threading.Lock()

_BBOX_FIELDS = [
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
]

INFO_TYPE = T.StructType(
    [
        T.StructField("decodable", T.BooleanType()),
        T.StructField("geom_type", T.StringType()),
        T.StructField("points", T.LongType()),
        *_BBOX_FIELDS,
        T.StructField("area", T.DoubleType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("parts", T.IntegerType()),
        T.StructField("holes", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("empty", T.BooleanType()),
    ]
)

REMAINDER_TYPE = T.StructType(
    [
        T.StructField("pieces", T.IntegerType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("smallest", T.DoubleType()),
    ]
)

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

CONTACT_TYPE = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("points", T.IntegerType())]
)

CHAINAGE_TYPE = T.StructType([T.StructField(name, T.DoubleType()) for name in ("from_m", "to_m", "distance")])

CELL_SHARE_TYPE = T.StructType(
    [
        T.StructField("area", T.DoubleType()),
        T.StructField("chi", T.IntegerType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("bottom", T.IntegerType()),
        T.StructField("corner", T.IntegerType()),
    ]
)

CELL_TYPE = T.StructType([T.StructField("cx", T.LongType()), T.StructField("cy", T.LongType())])

# SQL function name -> (nested Java class, return type)
FUNCTIONS: dict[str, tuple[str, T.DataType]] = {
    "geom_info": ("Info", INFO_TYPE),
    "geom_area": ("Area", T.DoubleType()),
    "geom_length": ("Length", T.DoubleType()),
    "geom_buffer": ("Buffer", T.BinaryType()),
    "geom_intersects": ("Intersects", T.BooleanType()),
    "geom_outline_box": ("OutlineBox", T.StructType(_BBOX_FIELDS)),
    "geom_outline_meets": ("OutlineMeets", T.BooleanType()),
    "geom_merges": ("Merges", T.BooleanType()),
    "geom_union_all": ("UnionAll", T.BinaryType()),
    "geom_clip": ("Clip", T.BinaryType()),
    "geom_without": ("Without", T.BinaryType()),
    "geom_intersection_area": ("IntersectionArea", T.DoubleType()),
    "geom_remainder": ("Remainder", REMAINDER_TYPE),
    "geom_distance": ("Distance", T.DoubleType()),
    "geom_distance_to_all": ("DistanceToAll", T.DoubleType()),
    "geom_chainage": ("Chainage", CHAINAGE_TYPE),
    "geom_centroid": ("CentroidXY", POINT_TYPE),
    "geom_line_contact": ("LineContact", CONTACT_TYPE),
    "geom_polygon_parts": ("PolygonParts", T.ArrayType(T.BinaryType())),
    "geom_clip_box": ("ClipBox", T.BinaryType()),
    "geom_as_multipolygon": ("AsMultiPolygon", T.BinaryType()),
    "geom_cells": ("Cells", T.ArrayType(CELL_TYPE)),
    "geom_is_usable_polygon": ("IsUsablePolygon", T.BooleanType()),
    "geom_outside_range": ("OutsideRange", T.BooleanType()),
    "geom_covered_by": ("CoveredBy", T.BooleanType()),
    "geom_cell_share": ("CellShare", CELL_SHARE_TYPE),
}


def _spark_jars_dir() -> Path:
    home = os.environ.get("SPARK_HOME")
    if home and (Path(home) / "jars").is_dir():
        return Path(home) / "jars"
    import pyspark

    return Path(pyspark.__file__).resolve().parent / "jars"


def _javac() -> str:
    java_home = os.environ.get("JAVA_HOME")
    if java_home and (Path(java_home) / "bin" / "javac").exists():
        return str(Path(java_home) / "bin" / "javac")
    found = shutil.which("javac")
    if not found:
        raise RuntimeError("a JDK with javac is needed to build the geometry functions")
    return found


def _build_dir() -> Path:
    configured = os.environ.get("LANDTAKE_JAR_DIR")
    return Path(configured) if configured else _HERE / "_build"


def build_jar(source: Path = _SOURCE) -> Path:
    """Compiles a file of functions once per version of it and returns the jar path."""
    digest = hashlib.sha256(source.read_bytes()).hexdigest()[:16]
    out_dir = _build_dir()
    jar = out_dir / f"landtake-{source.stem}-{digest}.jar"
    if jar.exists():
        return jar
    out_dir.mkdir(parents=True, exist_ok=True)
    work = Path(tempfile.mkdtemp(prefix="build-", dir=out_dir))
    classes = work / "classes"
    classes.mkdir()
    classpath = str(_spark_jars_dir() / "*")
    subprocess.run(
        [_javac(), "-nowarn", "-source", "17", "-target", "17", "-d", str(classes),
         "-cp", classpath, str(source)],
        check=True,
        capture_output=True,
    )
    staged = work / jar.name
    jar_tool = str(Path(_javac()).with_name("jar"))
    subprocess.run([jar_tool, "cf", str(staged), "-C", str(classes), "."], check=True,
                   capture_output=True)
    os.replace(staged, jar)
    shutil.rmtree(work, ignore_errors=True)
    return jar


def register_functions(spark: SparkSession, source: Path, name: str, functions: dict[str, tuple[str, T.DataType]]) -> None:
    """Attaches a file of functions to the session, once, under their SQL names.

    ``name`` is the Java class that holds them; ``functions`` gives for each SQL name the nested class
    and the type of its result.
    """
    with _LOCK:
        if spark.catalog.functionExists(next(iter(functions))):
            return
        spark.sql(f"ADD JAR '{build_jar(source)}'")
        for sql_name, (nested, return_type) in functions.items():
            spark.udf.registerJavaFunction(sql_name, f"{name}${nested}", return_type)


def register_geometry_functions(spark: SparkSession) -> None:
    """Attaches the jar to the session and registers every ``geom_*`` SQL function."""
    register_functions(spark, _SOURCE, _CLASS, FUNCTIONS)
