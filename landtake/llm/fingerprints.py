"""Fingerprints of documents that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table. Every paragraph's digest is added to one cell in
each of three tables; a cell keeps a count and the exclusive or of its digests and of their check
hashes. Subtracting two fingerprints leaves only the paragraphs that differ. A cell that holds a single one
gives its digest away; taking that out of the other tables frees further ones, until nothing is left.
If something is left, the tables were too small, and larger ones are filled from the digests.

A fingerprint grows with its text, to one cell in each table for up to eight digests; the larger of two is
folded to the size of the smaller. So fingerprints alone tell what differs while that is a small part, and
``differences`` tells it for any two texts. Both work inside a row: nothing is shuffled for them.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landtake.jvm import register_functions
from landtake.session import save_work

#: A few words of a paragraph. Certain letters at a word's end close a piece, so that after an insertion the
#: pieces soon are the same again. Without any such place, a piece has 160 characters.
PIECE = r"[^\n]{12,160}?(?:[dlry.!?][ \t]+|[。，、！？])|[^\n]{1,160}"
#: Documents with neighbouring ids that are handled together, as a power of two.
NEIGHBOUR_BITS = 8
#: The same for bare numbers whose next smaller one is sought.
GROUP_BITS = 12

_SIDES = T.StructType([T.StructField("only_a", T.ArrayType(T.LongType())), T.StructField("only_b", T.ArrayType(T.LongType()))])
_FUNCTIONS = {
    "digest_fingerprint": ("Fingerprint", T.StringType()),
    "digest_fingerprints_subtracted": ("Subtracted", _SIDES),
    "digest_differences": ("Differences", _SIDES),
}


def register(spark: SparkSession) -> None:
    """Makes the functions of this module known to the session."""
    register_functions(spark, Path(__file__).with_name("DigestTables.java"), "landtake.text.DigestTables", _FUNCTIONS)


def digests(text: Column) -> Column:
    """Distinct digests of the paragraphs and of the pieces of every paragraph.

    The latter let texts be partly alike whose paragraphs are long or few.
    """
    paragraphs = F.filter(F.split(text, "\n+"), lambda p: p != "")
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.concat(F.transform(paragraphs, lambda p: F.xxhash64(p)), F.transform(pieces, lambda p: F.xxhash64(p, F.lit("piece")))))


def fingerprint(own: Column) -> Column:
    """The tables of a set of digests, as text. Equal sets have equal fingerprints."""
    return F.call_function("digest_fingerprint", own)


def subtracted(a: Column, b: Column) -> Column:
    """Digests that only one of two fingerprints holds, as arrays ``only_a`` and ``only_b``; null if they are too many."""
    return F.call_function("digest_fingerprints_subtracted", a, b)


def differences(a: Column, b: Column) -> Column:
    """Digests that only one of two sets holds, as arrays ``only_a`` and ``only_b``.

    Starts with tables of the size that the smaller set's fingerprint has, and doubles them until they suffice.
    """
    return F.call_function("digest_differences", a, b)


def likeness(a: Column, b: Column) -> Column:
    """Share of common digests among all digests of two sets; two empty sets are alike."""
    both, found = F.size(a) + F.size(b), differences(a, b)
    differing = F.size(found["only_a"]) + F.size(found["only_b"])
    return F.when(both == 0, F.lit(1.0)).otherwise((both - differing) / (both + differing))


def next_below(ids: DataFrame, levels: int = 2) -> DataFrame:
    """The next smaller number of each distinct ``id``: ``id, next``; null for the smallest.

    Numbers are ordered in groups of neighbours; the greatest of the group below comes from the same
    search over the groups.
    """
    if not levels:
        return ids.select("id", F.lead("id").over(Window.orderBy(F.desc("id"))).alias("next"))
    grouped = ids.withColumn("group", F.shiftright("id", GROUP_BITS))
    inside = grouped.withColumn("next", F.lead("id").over(Window.partitionBy("group").orderBy(F.desc("id"))))
    greatest = save_work(grouped.groupBy("group").agg(F.max("id").alias("greatest")))
    below = next_below(greatest.select(F.col("group").alias("id")), levels - 1).join(
        greatest.withColumnRenamed("group", "next"), "next").select(F.col("id").alias("group"), "greatest")
    return inside.join(below, "group", "left").select("id", F.coalesce("next", "greatest").alias("next"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Compares each document with an edited version of it and with the next document.

    In the edited version the last third of the characters (rounded down) is replaced by as many from
    the beginning of the next document, the one with the next smaller id; after the last comes the
    first. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text is an empty one. Rows that share an id follow each other by their text.
    Rows without an id come last, in an order by their text's hash. An empty table gives no rows.

    Texts are shuffled once, in groups of neighbouring ids, where the next row is at hand. Only the
    last row of a group takes its text from another one.
    """
    register(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    unnamed = F.shiftrightunsigned(F.xxhash64(text), 2) - F.lit(2**63 - 1) - 1
    base = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("id"), text.alias("text"))
    base = base.withColumn("group", F.shiftright("id", NEIGHBOUR_BITS))
    greatest = save_work(base.groupBy("group").agg(F.max("id").alias("id")))
    top = greatest.agg(F.max("group")).first()[0]
    after = next_below(greatest.select(F.col("group").alias("id")), 1)
    after = after.select(F.col("id").alias("taker"), F.coalesce("next", F.lit(top)).alias("group"))
    edges = save_work(after.join(greatest, "group").select("taker", "id"))
    given = base.join(edges, "id").groupBy(F.col("taker").alias("group")).agg(F.min("text").alias("given"))
    in_order = Window.partitionBy("group").orderBy(F.desc("id"), "text")
    base = base.withColumn("following", F.lead("text").over(in_order)).join(given, "group").withColumn("following", F.coalesce("following", "given"))
    n = F.char_length("text")
    taken = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - taken), F.left("following", taken))
    versions = base.select("doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"), "following")
    versions = versions.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"), digests(F.col("following")).alias("next"))
    own, changed = F.col("own"), F.col("changed")
    return versions.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(own).alias("fingerprint"), fingerprint(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"), likeness(own, F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version."""
    return compare_versions(spark.read.parquet(f"{folder}/documents.parquet"))
