"""Ledgers, fault reports, corridor hits and owner totals kept current over streams.

Layer rows (or register rows, or roads) arrive as a Structured Streaming file source; the other
tables are read whole. Stateless work (the fault report) is a stream-static join written to a
file sink, which the checkpoint makes exactly-once. Stateful work runs in ``foreachBatch``:
each batch appends what arrived or was learned to one log and the ledger rows it changed to a *changes*
log, both keyed by the batch id. A batch replayed after a failure writes a second attempt under the same
batch id, which may differ if a tariff changed meanwhile. Readers take the last finished attempt
only, so no row is lost or counted twice. The current table is the newest change per key.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landtake import schemas
from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.functions.codes import compound_code
from landtake.operators import layers
from landtake.operators.lookups import find_faults, register_side
from landtake.plans import ledgers as L
from landtake.plans.totals import LedgerSet, owner_totals
from landtake.sources.catalogue import SmallFiles
from landtake.sources.tables import Inputs

OUTLINES = "num string, geom binary"
MONEY = "price int, type_name string, area_money double, members_price int, sum_money double, area double"
OWNER = "id string, owner_name string, members int, phone string, address string"
LAND_CHANGES = f"num string, type string, {MONEY}, {OWNER}, geom binary, deleted boolean"
HOUSE_CHANGES = f"num string, type string, floor int, {MONEY}, {OWNER}, geom binary, deleted boolean"


class BatchLog:
    """Append-only log of per-batch results under ``root``: ``batch=<id>/attempt=<uuid>``.

    An empty file in ``<root>-attempts`` names each finished attempt.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.finished = SmallFiles(spark, f"{self.root}-attempts")

    def _path(self, batch_id: int, attempt: str) -> str:
        return f"{self.root}/batch={batch_id}/attempt={attempt}"

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Writes a batch's rows as a new attempt, then names that attempt as the batch's valid one; returns its rows."""
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(self._path(batch_id, attempt))
        self.finished.create(f"{batch_id}-{attempt}", "")
        return self.spark.read.schema(self.schema).parquet(self._path(batch_id, attempt))

    def read(self) -> DataFrame:
        """Rows of each batch's last finished attempt, with their ``batch`` id."""
        last: dict[int, str] = {}
        for name in self.finished.names():
            batch, _, attempt = name.partition("-")
            last[int(batch)] = max(attempt, last.get(int(batch), ""))
        full = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
        if not last:
            return self.spark.createDataFrame([], full).limit(0).drop("attempt")
        paths = [self._path(batch, attempt) for batch, attempt in last.items()]
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*paths).drop("attempt")


def latest(changes: DataFrame, key: list[str]) -> DataFrame:
    """Newest logged row per key, tombstones removed."""
    newest = changes.groupBy(*key).agg(F.max("batch").alias("batch"))
    return changes.join(newest, key + ["batch"]).filter(~F.col("deleted")).drop("batch", "deleted")


def _start(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, query_name: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
            .queryName(query_name).trigger(availableNow=True).start())


def _finish(queries: list[StreamingQuery]) -> None:
    """Waits for streams that run side by side; if one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schemas.TABLES[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _start_land_ledger(inputs: Inputs, asset: str, stream_path: str, out: str, checkpoint: str, cfg: AssessmentConfig,
                       files_per_batch: int, pieces: DataFrame) -> tuple[StreamingQuery, BatchLog]:
    """Starts a field or pond ledger's stream; returns it with the log of ledger rows that it changes.

    Only outlines that arrive are joined with the corridor. Earlier ones are read for the numbers this touches,
    which lose their row if any of them differs.
    """
    spark = inputs.spark
    cls = L.CLASSES[asset]
    arrived = BatchLog(spark, f"{out}/arrived", OUTLINES)
    changes = BatchLog(spark, f"{out}/changes", LAND_CHANGES)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = arrived.append(layers.present(batch), batch_id)
        kept: list[DataFrame] = []
        led = L.land_ledger(inputs, cls, cfg, pieces, kept=kept, layer=new, known=arrived.read()).persist()
        # A number that has a row and arrives anew keeps the row only if the corridor touches the same outline again.
        had = changes.read().select("num").distinct()
        gone = had.join(new, "num", "left_semi").join(led.select("num"), "num", "left_anti")
        rows = led.withColumn("deleted", F.lit(False)).unionByName(
            gone.withColumn("deleted", F.lit(True)), allowMissingColumns=True)
        changes.append(rows, batch_id)
        for cached in (led, *kept):
            cached.unpersist()

    return _start(_read_stream(spark, stream_path, cls.layer, files_per_batch), on_batch, checkpoint, f"{asset}_ledger"), changes


def _land_rows(changes: BatchLog) -> DataFrame:
    return latest(changes.read(), ["num"]).select(*L.LAND_COLUMNS)


def stream_land_ledger(inputs: Inputs, asset: str, stream_path: str, out: str, checkpoint: str,
                       cfg: AssessmentConfig = AssessmentConfig(), files_per_batch: int = 1) -> DataFrame:
    """Keeps a field or pond ledger current while parcel rows arrive; returns the current table."""
    pieces = L.pieces_for(inputs, cfg).persist()
    query, changes = _start_land_ledger(inputs, asset, stream_path, out, checkpoint, cfg, files_per_batch, pieces)
    _finish([query])
    pieces.unpersist()
    return _land_rows(changes)


def _start_house_ledger(inputs: Inputs, stream_path: str, out: str, checkpoint: str, cfg: AssessmentConfig,
                        files_per_batch: int, pieces: DataFrame) -> tuple[StreamingQuery, BatchLog]:
    """Starts the house ledger's stream; returns it with the log of ledger rows that it changes.

    A batch prices the buildings of compounds that it brings footprints of and that were touched by then.
    """
    spark = inputs.spark
    arrived = BatchLog(spark, f"{out}/arrived", OUTLINES)
    touched = BatchLog(spark, f"{out}/touched", "compound string")
    changes = BatchLog(spark, f"{out}/changes", HOUSE_CHANGES)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = arrived.append(layers.present(batch), batch_id)
        touched.append(L.touched_compound_codes(new, pieces, cfg), batch_id)
        brought = new.select(compound_code(F.col("num"), cfg.compound_prefix).alias("compound"))
        compounds = touched.read().select("compound").distinct().join(brought, "compound", "left_semi")
        houses = register_side(L.expand_compounds(compounds, inputs.house_register, cfg.compound_prefix), with_floor=True).persist()
        led = L.price_houses(houses, L.footprint_areas(arrived.read(), houses.select("num")), inputs, cfg)
        changes.append(led.withColumn("deleted", F.lit(False)), batch_id)
        houses.unpersist()

    return _start(_read_stream(spark, stream_path, "house_footprints", files_per_batch), on_batch, checkpoint, "house_ledger"), changes


def _house_rows(changes: BatchLog) -> DataFrame:
    cols = [c for c in L.HOUSE_COLUMNS if c != "floor"] + ["floor"]
    return latest(changes.read(), ["num"]).select(*cols)


def stream_house_ledger(inputs: Inputs, stream_path: str, out: str, checkpoint: str,
                        cfg: AssessmentConfig = AssessmentConfig(), files_per_batch: int = 1) -> DataFrame:
    """Keeps the house ledger current while footprints arrive, expanding touched compounds."""
    pieces = L.pieces_for(inputs, cfg).persist()
    query, changes = _start_house_ledger(inputs, stream_path, out, checkpoint, cfg, files_per_batch, pieces)
    _finish([query])
    pieces.unpersist()
    return _house_rows(changes)


def stream_fault_report(inputs: Inputs, stream_path: str, out: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Field register faults reported as register rows arrive (stream-static joins, file sink)."""
    spark = inputs.spark
    stream = _read_stream(spark, stream_path, "field_register", files_per_batch)
    faults = find_faults(stream, inputs.field_types, inputs.owners, inputs.field_parcels)
    q = (faults.writeStream.format("parquet").option("path", f"{out}/rows")
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def stream_corridor_hits(inputs: Inputs, stream_path: str, out: str, checkpoint: str,
                         cfg: AssessmentConfig = AssessmentConfig(), files_per_batch: int = 1) -> DataFrame:
    """Parcels and footprints newly hit as road rows arrive; contact_only is kept current."""
    spark = inputs.spark
    facts = BatchLog(spark, f"{out}/facts", T.StructType([
        T.StructField("layer", T.StringType()), T.StructField("num", T.StringType()),
        T.StructField("positive", T.BooleanType())]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        from landtake.operators.corridor import corridor_pieces

        pieces = corridor_pieces(batch, cfg.extra_width, cfg.integer_width).persist()
        parts = []
        for name in schemas.LAYERS:
            hits = L.hit_pairs(inputs.table(name), pieces, cfg)
            parts.append(hits.groupBy("num").agg(
                F.max(G.intersection_area(F.col("geom"), F.col("r_geom")) > 0).alias("positive")
            ).select(F.lit(name).alias("layer"), "num", "positive"))
        facts.append(parts[0].unionByName(parts[1]).unionByName(parts[2]), batch_id)
        pieces.unpersist()

    _finish([_start(_read_stream(spark, stream_path, "roads", files_per_batch), on_batch, checkpoint, "corridor_hits")])
    seen = facts.read()
    return seen.groupBy("layer", "num").agg((~F.max("positive")).alias("contact_only"))


def stream_owner_totals(inputs: Inputs, stream_paths: dict[str, str], out: str, checkpoint: str,
                        cfg: AssessmentConfig = AssessmentConfig(), files_per_batch: int = 1) -> DataFrame:
    """Per-owner totals while the three layers arrive as streams side by side, from the current ledgers."""
    pieces = L.pieces_for(inputs, cfg).persist()
    running: dict[str, tuple[StreamingQuery, BatchLog]] = {}
    try:
        for asset in ("field", "pond"):
            running[asset] = _start_land_ledger(inputs, asset, stream_paths[asset], f"{out}/{asset}", f"{checkpoint}/{asset}",
                                                cfg, files_per_batch, pieces)
        running["house"] = _start_house_ledger(inputs, stream_paths["house"], f"{out}/house", f"{checkpoint}/house",
                                               cfg, files_per_batch, pieces)
    finally:
        _finish([query for query, _ in running.values()])
    pieces.unpersist()
    frames = {asset: (_house_rows if asset == "house" else _land_rows)(changes) for asset, (_, changes) in running.items()}
    return owner_totals(inputs, LedgerSet(inputs, cfg, frames=frames))
