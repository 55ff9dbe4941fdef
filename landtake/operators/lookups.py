"""Lookups of tariffs and owners that keep every asset row (left outer joins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake.operators.sizing import within_bytes

# Tariff tables are fixed code lists; above this size they are joined like any other table.
TARIFF_BROADCAST_BYTES = 8 * 1024 * 1024


def small_lookup(df: DataFrame, limit_bytes: int = TARIFF_BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for a lookup table once its size is checked to be small."""
    payload = F.concat_ws("", *[F.col(c).cast("string") for c in df.columns])
    return F.broadcast(df) if within_bytes(df, payload, limit_bytes) else df


def tariff_side(types: DataFrame) -> DataFrame:
    """Tariff columns renamed for the ledger; the code comes from the tariff row itself."""
    return small_lookup(
        types.select(
            F.col("type").alias("t_type"),
            F.col("price"),
            F.col("name").alias("type_name"),
        )
    )


def owner_side(owners: DataFrame) -> DataFrame:
    """Owner columns renamed for the ledger; the id comes from the owner row itself."""
    return owners.select(
        F.col("id").alias("o_id"),
        F.col("name").alias("owner_name"),
        F.col("members"),
        F.col("phone"),
        F.col("address"),
    )


def enrich(assets: DataFrame, types: DataFrame, owners: DataFrame,
           type_col: str = "_rtype", id_col: str = "_rid") -> DataFrame:
    """Adds tariff and owner columns by exact match, keeping rows that match nothing.

    A dangling or NULL code leaves the tariff columns NULL; a dangling or NULL owner id leaves
    the owner columns NULL. The output ``t_type`` and ``o_id`` are the lookup side's keys.
    """
    return assets.join(tariff_side(types), F.col(type_col) == F.col("t_type"), "left").join(
        owner_side(owners), F.col(id_col) == F.col("o_id"), "left"
    )


def register_side(register: DataFrame, with_floor: bool = False) -> DataFrame:
    """Register columns renamed so that the lookup keys never shadow the ledger's output keys."""
    cols = [F.col("num"), F.col("id").alias("_rid"), F.col("type").alias("_rtype")]
    if with_floor:
        cols.append(F.col("floor"))
    return register.select(*cols)


def find_faults(register: DataFrame, types: DataFrame, owners: DataFrame,
                layer: DataFrame) -> DataFrame:
    """Register rows whose owner, tariff or geometry lookup fails.

    Returns ``num, id, type, has_geom``: ``id`` and ``type`` are the matched lookup keys (NULL
    when the lookup fails) and ``has_geom`` whether a layer row with that number has geometry.
    Three left joins rather than anti-joins, so the lookups that did resolve stay visible.
    """
    with_geom = (
        layer.filter(F.col("geom").isNotNull() & F.col("num").isNotNull())
        .select(F.col("num").alias("g_num"))
        .distinct()
    )
    owner_ids = owners.select(F.col("id").alias("o_id"))
    codes = small_lookup(types.select(F.col("type").alias("t_type")))
    joined = (
        register.select("num", F.col("id").alias("_rid"), F.col("type").alias("_rtype"))
        .join(codes, F.col("_rtype") == F.col("t_type"), "left")
        .join(owner_ids, F.col("_rid") == F.col("o_id"), "left")
        .join(with_geom, F.col("num") == F.col("g_num"), "left")
    )
    return joined.filter(
        F.col("o_id").isNull() | F.col("t_type").isNull() | F.col("g_num").isNull()
    ).select(
        "num",
        F.col("o_id").alias("id"),
        F.col("t_type").alias("type"),
        F.col("g_num").isNotNull().alias("has_geom"),
    )
