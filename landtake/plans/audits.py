"""Reviews and summaries over the ledgers: who is owed what, where, and what blocks payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions.codes import compound_code, is_clean_phone
from landtake.plans import ledgers as L
from landtake.plans.totals import LedgerSet, owner_totals
from landtake.session import cut_lineage
from landtake.sources.tables import Inputs

CLASS_ORDER = ("field", "pond", "house")


def _ledgers(inputs: Inputs, ledgers: LedgerSet | None) -> LedgerSet:
    return ledgers or LedgerSet(inputs)


def top_ranked(df: DataFrame, value: str, k: int = 100) -> DataFrame:
    """Rows whose ``rank`` (1 for the largest ``value``, ties share, gaps follow) is at most k.

    The k-th largest value is found with a distributed top-k (per-partition heaps merged). Ranks are
    worked out over the distinct values from there up, at most k of them, so any number of rows may tie.
    """
    # Stored, because sums of doubles can differ in the last bits from one calculation to the next.
    ranked_values = cut_lineage(df.filter(F.col(value).isNotNull()))
    kth = ranked_values.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).first()[0]
    if kth is None:
        return ranked_values.withColumn("rank", F.lit(None).cast("int")).limit(0)
    head = ranked_values.filter(F.col(value) >= F.lit(kth))
    above = Window.orderBy(F.col("_value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = head.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_value", (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return head.join(F.broadcast(ranks), F.col(value) == F.col("_value")).drop("_value")


def owner_grand_totals(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Per owner with ledger rows: total owed over all classes, priced and unpriced row counts."""
    rows = _ledgers(inputs, ledgers).all_rows(["id", "sum_money"]).filter(F.col("id").isNotNull())
    per = rows.groupBy("id").agg(
        F.sum("sum_money").alias("total"),
        F.count("sum_money").alias("priced_rows"),
        F.sum(F.when(F.col("sum_money").isNull(), 1).otherwise(0)).cast("long").alias("unpriced_rows"),
    )
    return per.join(inputs.owners.select("id"), "id", "left_semi")


def top_owners(inputs: Inputs, ledgers: LedgerSet | None = None, k: int = 100) -> DataFrame:
    """The k owners owed the most in total, ranked; ties at k can give more rows."""
    totals = owner_grand_totals(inputs, ledgers).join(inputs.owners.select("id", "name"), "id")
    return top_ranked(totals, "total", k).select("rank", "id", "name", "total")


def largest_takings(inputs: Inputs, ledgers: LedgerSet | None = None, k: int = 100) -> DataFrame:
    """The k land parcels losing the most area to the corridor, ranked."""
    ls = _ledgers(inputs, ledgers)
    rows = ls.get("field").select(F.lit("field").alias("class"), "num", "area", "id").unionByName(
        ls.get("pond").select(F.lit("pond").alias("class"), "num", "area", "id")
    )
    return top_ranked(rows, "area", k).select("rank", "class", "num", "area", "id")


def allowance_gaps(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Owners with NULL members and ledger rows: row count and land value at stake."""
    rows = _ledgers(inputs, ledgers).all_rows(["id", "area_money"])
    gaps = inputs.owners.filter(F.col("members").isNull()).select("id")
    return (
        rows.join(gaps, "id", "left_semi")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("assets"), F.sum("area_money").alias("area_money"))
    )


def approx_affected_owners(inputs: Inputs, ledgers: LedgerSet | None = None,
                           rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of distinct owner ids per class and over all classes."""
    rows = _ledgers(inputs, ledgers).all_rows(["id"]).filter(F.col("id").isNotNull())
    per_class = rows.groupBy("class").agg(F.approx_count_distinct("id", rsd).cast("double").alias("owners"))
    overall = rows.agg(F.approx_count_distinct("id", rsd).cast("double").alias("owners")).select(
        F.lit("all").alias("class"), "owners"
    )
    present = F.array(*[F.lit(c) for c in CLASS_ORDER])
    classes = inputs.spark.range(1).select(F.explode(present).alias("class"))
    per_class = classes.join(per_class, "class", "left").select(
        "class", F.coalesce("owners", F.lit(0.0)).alias("owners")
    )
    return per_class.unionByName(overall)


def compensation_by_address(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Owners, rows and money per stored owner address (NULL address is one group)."""
    rows = _ledgers(inputs, ledgers).all_rows(["id", "address", "sum_money"])
    return rows.groupBy("address").agg(
        F.countDistinct("id").alias("owners"),
        F.count(F.lit(1)).alias("assets"),
        F.sum("sum_money").alias("sum_money"),
    )


def compensation_quantiles(inputs: Inputs, ledgers: LedgerSet | None = None,
                           qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ledger totals per class."""
    rows = _ledgers(inputs, ledgers).all_rows(["sum_money"]).filter(F.col("sum_money").isNotNull())
    per = rows.groupBy("class").agg(
        F.percentile_approx("sum_money", list(qs), accuracy).alias("values")
    )
    grid = inputs.spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in ("field", "pond", "house")])).alias("class")
    )
    joined = grid.join(per, "class", "left")
    return joined.select(
        "class",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                               F.coalesce(F.col("values"), F.array_repeat(F.lit(None).cast("double"), len(qs))).alias("value"))).alias("z"),
    ).select("class", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def compound_totals(inputs: Inputs, ledgers: LedgerSet | None = None, prefix_len: int = 6) -> DataFrame:
    """Per touched compound: buildings, floor area, money owed and distinct owners."""
    h = _ledgers(inputs, ledgers).get("house")
    floor_area = F.when(F.col("area").isNotNull() & F.col("floor").isNotNull(), F.col("area") * F.col("floor"))
    return h.groupBy(compound_code(F.col("num"), prefix_len).alias("compound")).agg(
        F.count(F.lit(1)).alias("buildings"),
        F.sum(floor_area).alias("floor_area"),
        F.sum("sum_money").alias("sum_money"),
        F.countDistinct("id").alias("owners"),
    )


def contact_only_parcels(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Land ledger rows with area exactly 0: the parcel only touches the corridor boundary."""
    ls = _ledgers(inputs, ledgers)
    return (
        ls.get("field").select(F.lit("field").alias("class"), "num", "area")
        .unionByName(ls.get("pond").select(F.lit("pond").alias("class"), "num", "area"))
        .filter(F.col("area") == 0)
        .select("class", "num")
    )


def ledger_reconciliation(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Per class: ledger total, sum of owner totals, and the amount held by no owner."""
    ls = _ledgers(inputs, ledgers)
    totals = owner_totals(inputs, ls)
    owner_sums = totals.agg(
        *[F.coalesce(F.sum(f"{c}_money"), F.lit(0.0)).alias(c) for c in CLASS_ORDER]
    )
    owner_rows = owner_sums.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("class"), F.col(c).alias("owner_total")) for c in CLASS_ORDER])).alias("s")
    ).select("s.*")
    rows = ls.all_rows(["id", "sum_money"])
    per = rows.groupBy("class").agg(
        F.coalesce(F.sum("sum_money"), F.lit(0.0)).alias("ledger_total"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("sum_money"))), F.lit(0.0)).alias("unowned_total"),
    )
    return owner_rows.join(per, "class", "left").select(
        "class",
        F.coalesce("ledger_total", F.lit(0.0)).alias("ledger_total"),
        "owner_total",
        F.coalesce("unowned_total", F.lit(0.0)).alias("unowned_total"),
    )


def ledger_summary_by_type(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Budget view: rows, area and amounts per class and tariff code."""
    rows = _ledgers(inputs, ledgers).all_rows(["type", "area", "area_money", "members_price", "sum_money"])
    return rows.groupBy("class", "type").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("area").alias("area"),
        F.sum("area_money").alias("area_money"),
        F.sum("members_price").cast("long").alias("members_price"),
        F.sum("sum_money").alias("sum_money"),
    )


def owner_contact_gaps(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Affected owners whose stored phone is not exactly 11 digits."""
    rows = _ledgers(inputs, ledgers).all_rows(["id"]).filter(F.col("id").isNotNull())
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("assets"))
    bad = inputs.owners.filter(~is_clean_phone(F.col("phone"))).select("id", "name", "phone")
    return bad.join(counts, "id").select("id", "name", "phone", "assets")


def owners_multi_class(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Owners with ledger rows in at least two classes, with their row counts per class."""
    rows = _ledgers(inputs, ledgers).all_rows(["id"]).filter(F.col("id").isNotNull())
    per = rows.groupBy("id").agg(
        *[F.sum(F.when(F.col("class") == c, 1).otherwise(0)).cast("long").alias(f"{c}_rows") for c in ("house", "field", "pond")]
    )
    classes = sum((F.when(F.col(f"{c}_rows") > 0, 1).otherwise(0) for c in ("house", "field", "pond")), F.lit(0))
    return per.withColumn("classes", classes.cast("int")).filter(F.col("classes") >= 2).select(
        "id", "classes", "house_rows", "field_rows", "pond_rows"
    )


def payment_blockers(inputs: Inputs, ledgers: LedgerSet | None = None) -> DataFrame:
    """Ledger rows with NULL sum_money and the reasons the amount is missing."""
    ls = _ledgers(inputs, ledgers)
    parts = []
    for asset in CLASS_ORDER:
        c = L.CLASSES[asset]
        led = ls.get(asset).filter(F.col("sum_money").isNull())
        reg = inputs.table(c.register).select("num", F.lit(True).alias("_registered"))
        led = led.join(reg, "num", "left")
        reasons = [
            F.when(F.col("_registered").isNull(), F.lit("no_register")),
            F.when(F.col("type").isNull(), F.lit("no_tariff")),
            F.when(F.col("type").isNotNull() & F.col("price").isNull(), F.lit("no_price")),
            F.when(F.col("id").isNull(), F.lit("no_owner")),
            F.when(F.col("id").isNotNull() & F.col("members").isNull(), F.lit("no_members")),
        ]
        if asset == "house":
            reasons += [
                F.when(F.col("area").isNull(), F.lit("no_footprint")),
                F.when(F.col("floor").isNull(), F.lit("no_floor")),
            ]
        parts.append(
            led.select(
                F.lit(asset).alias("class"),
                "num",
                F.array_sort(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reasons"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def touched_compounds(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                      ledgers: LedgerSet | None = None) -> DataFrame:
    """Compound codes of touched footprints, building counts and whether any is registered."""
    ls = _ledgers(inputs, ledgers)
    codes = L.touched_compound_codes(inputs.house_footprints, ls.pieces, cfg)
    registered = inputs.house_register.select(
        compound_code(F.col("num"), cfg.compound_prefix).alias("compound")
    ).distinct().withColumn("registered", F.lit(True))
    return codes.join(registered, "compound", "left").select(
        "compound", "touched_buildings", F.coalesce("registered", F.lit(False)).alias("registered")
    )


def untouched_sibling_houses(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                             ledgers: LedgerSet | None = None) -> DataFrame:
    """House ledger rows paid only because another building of their compound is touched."""
    ls = _ledgers(inputs, ledgers)
    touched = L.touched_footprints(inputs.house_footprints, ls.pieces, cfg)
    nums = ls.get("house").select("num").join(touched, "num", "left_anti")
    with_geom = (
        inputs.house_footprints.filter(F.col("geom").isNotNull() & F.col("num").isNotNull())
        .select("num").distinct().withColumn("has_footprint", F.lit(True))
    )
    return nums.join(with_geom, "num", "left").select(
        "num",
        compound_code(F.col("num"), cfg.compound_prefix).alias("compound"),
        F.coalesce("has_footprint", F.lit(False)).alias("has_footprint"),
    )
