"""Mines phrases whose words occur together more often than apart, by joins of occurrence relations.

An occurrence relation tells where the phrases of some length stand: the text, the place and the phrase. Two
phrases of k words at neighbouring places of a piece of text overlap in a phrase of k + 1 words, so merging a
relation with itself by text and next place gives the occurrences of the next length. Only those of frequent
phrases are merged: no phrase is more frequent than its parts.

Relations are stored packed, with one row for each stretch of text: a list that names, place by place, one of the
stretch's different phrases, or none where a piece or text ends. Only the different phrases of a stretch are
shuffled, with how often they occur there. They are counted by phrase, and each stretch is told the numbers of
its frequent ones. So neither a common phrase nor a long text gathers its occurrences in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landtake.llm.wordarrays import Words, buffers, mixed, slices
from landtake.session import save_work, ship_package

LEAST = 30
LONGEST = 4
FIRST = 2000
#: A phrase is left out if a longer one holds it and has at least this share of its occurrences, in percent.
ABSORBED = 80
SCALE = 2_000_000

ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
SEPARATES = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
SMALL_LETTER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)

#: Text in a stretch; a longer text makes a stretch of its own. Long stretches repeat more, which leaves less to count.
STRETCH_BYTES = 4 << 20
#: Text behind the phrases that are counted in one task.
BUCKET_BYTES = 16 << 20

#: A stretch's list of places, without a bucket, or its different phrases that are counted in a bucket.
RELATION = "stretch long, bucket long, count long, size long, data binary"
#: A frequent phrase with its number, or the numbers of a stretch's phrases within a bucket.
COUNTED = "a long, number long, stretch long, bucket long, count long, data binary"


def _bytes(*columns: np.ndarray) -> bytes:
    """Numbers with all their first bytes in front, then all second ones, which packs well."""
    return b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)


def _numbers(data: bytes, count: int, *kinds: str) -> list[np.ndarray]:
    found, at = [], 0
    for kind in map(np.dtype, kinds):
        size = kind.itemsize * count
        found.append(np.frombuffer(data, np.uint8, size, at).reshape(kind.itemsize, count).T.copy().view(kind).ravel())
        at += size
    return found


def _pack(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def _unpack(data: pa.Scalar, size: int) -> bytes:
    return pa.decompress(data.as_buffer(), size, "zstd", asbytes=True)


def _stretch(stretch: int, places: np.ndarray, bucket: np.ndarray, begins: np.ndarray, data: list[bytes]) -> pa.Table:
    """Packed rows of a stretch: its places, and its phrases for each bucket, which start at ``begins``."""
    data = [_bytes(places), *data]
    return pa.table({
        "stretch": pa.array(np.full(len(data), stretch)), "bucket": pa.array([None, *bucket.tolist()], pa.int64()),
        "count": pa.array([len(places), *np.diff(begins).tolist()], pa.int64()), "size": pa.array([len(d) for d in data], pa.int64()),
        "data": pa.array([_pack(d) for d in data], pa.binary()),
    })


def _dealt(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of phrases by bucket, the number from 1 that each gets in it, the buckets, and where they begin and end."""
    order = np.argsort(bucket, kind="stable")
    name = np.empty(len(order), dtype=np.uint32)
    name[order] = np.arange(1, len(order) + 1)
    found, begins = np.unique(bucket[order], return_index=True)
    return order, name, found, np.append(begins, len(order))


def _words(buckets: int):
    """The relation of single words, with the language of each stretch and its number ``n`` of words."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                data, offsets = buffers(own.column("text"))
                for i, j in slices(offsets, STRETCH_BYTES):
                    read = Words(SMALL_LETTER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i], SEPARATES)
                    if len(read.starts):
                        found = _stretch(own.column("row")[i].as_py(), *_different_words(read))
                        n = [len(read.starts), *[0] * (len(found) - 1)]
                        yield from found.append_column("lang", pa.array([lang.as_py()] * len(n))).append_column("n", pa.array(n)).to_batches()

    def _different_words(read: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        bounds = np.concatenate([[0], np.cumsum(read.ends - read.starts)]).astype(np.int64)
        letters = read.data[~SEPARATES[read.data]]
        spelt = pa.LargeStringArray.from_buffers(len(read.starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
        # In alphabetical order, neighbours look alike and pack well.
        order = pc.array_sort_indices(spelt.dictionary).to_numpy()
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        word = rank[spelt.indices.to_numpy()]
        known = spelt.dictionary.take(pa.array(order))
        lines = pc.binary_join_element_wise(known, pa.scalar("", known.type), pa.scalar("\n", known.type))
        hashes = Words(*buffers(lines), SEPARATES).hashes
        dealt, name, bucket, begins = _dealt((hashes % np.uint64(buckets)).astype(np.int64))
        times = np.bincount(word)[dealt].astype("<u4")
        text, ends = buffers(lines.take(pa.array(dealt)))
        piece = np.cumsum(ENDS_PIECE[read.data])[read.starts]
        apart = np.concatenate([[False], (np.diff(read.rows) > 0) | (np.diff(piece) > 0)])
        places = np.zeros(len(word) + np.count_nonzero(apart), dtype="<u4")
        places[np.arange(len(word)) + np.cumsum(apart)] = name[word]
        data = [_bytes(times[i:j]) + text[ends[i] : ends[j]].tobytes() for i, j in zip(begins, begins[1:], strict=False)]
        return places, bucket, begins, data

    return words


def _longer(buckets: int):
    """Merges the places of a stretch with themselves by next place, where both phrases are frequent."""

    def longer(places: pa.Table, numbers: pa.Table) -> pa.Table:
        stretch, count, size = (places[c][0].as_py() for c in ("stretch", "count", "size"))
        (name,) = _numbers(_unpack(places["data"][0], size), count, "<u4")
        number = [np.zeros(1, np.int64)]
        for row in np.argsort(numbers["bucket"].to_numpy()).tolist():
            bucket, n = numbers["bucket"][row].as_py(), numbers["count"][row].as_py()
            (within,) = _numbers(_unpack(numbers["data"][row], 4 * n), n, "<u4")
            number.append(np.where(within > 0, within + (np.int64(bucket) << 32), 0))
        number = np.concatenate(number)
        frequent = number[name] > 0
        at = np.flatnonzero(frequent[:-1] & frequent[1:])
        both, pair, times = np.unique(name[at].astype(np.int64) << 32 | name[at + 1], return_inverse=True, return_counts=True)
        first, following = number[both >> 32], number[both & 0xFFFFFFFF]
        order, name, bucket, begins = _dealt((mixed(first.view(np.uint64) * np.uint64(3) + following.view(np.uint64)) % np.uint64(buckets)).astype(np.int64))
        first, following, times = first[order], following[order], times[order].astype("<u4")
        merged = np.zeros(max(0, count - 1), dtype="<u4")
        merged[at] = name[pair]
        data = [_bytes(times[i:j], first[i:j], following[i:j]) for i, j in zip(begins, begins[1:], strict=False)]
        return _stretch(stretch, merged, bucket, begins, data)

    return longer


def _numbered(packed: pa.Table, times: np.ndarray, order: np.ndarray, new: np.ndarray, least: int) -> tuple[np.ndarray, pa.Table]:
    """Counts the phrases of a bucket, and numbers the frequent ones.

    ``order`` sorts the stretches' phrases, and ``new`` tells where another phrase begins in it. Returns one place of
    each frequent phrase, and a table of these phrases followed by the stretches' numbers.
    """
    begins = np.flatnonzero(new)
    total = np.add.reduceat(times[order].astype(np.int64), begins)
    frequent = total >= least
    within = np.empty(len(order), dtype="<u4")
    within[order] = np.where(frequent, np.cumsum(frequent), 0)[np.cumsum(new) - 1]
    bucket, count = packed["bucket"][0].as_py(), packed["count"].to_numpy()
    ends = np.cumsum(count)
    numbers = pa.table({"stretch": packed["stretch"], "bucket": packed["bucket"], "count": packed["count"],
                        "data": pa.array([_pack(_bytes(within[j - n : j])) for j, n in zip(ends, count, strict=True)], pa.binary())})
    phrases = pa.table({"a": total[frequent], "number": np.arange(1, np.count_nonzero(frequent) + 1) + (bucket << 32)})
    return order[begins[frequent]], pa.concat_tables([phrases, numbers], promote_options="default")


def _frequent_words(least: int):
    def words(packed: pa.Table) -> pa.Table:
        lang, count = packed["lang"].combine_chunks().dictionary_encode(), packed["count"].to_numpy()
        data = [_unpack(d, n) for d, n in zip(packed["data"], packed["size"].to_pylist(), strict=True)]
        times = np.concatenate([_numbers(d, n, "<u4")[0] for d, n in zip(data, count, strict=True)])
        text = b"".join(d[4 * n :] for d, n in zip(data, count, strict=True))
        ends = np.concatenate([[0], np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1])
        words = pa.LargeStringArray.from_buffers(len(times), pa.py_buffer(ends), pa.py_buffer(text)).dictionary_encode()
        rank = np.empty(len(words.dictionary), dtype=np.int64)
        rank[pc.array_sort_indices(words.dictionary).to_numpy()] = np.arange(len(rank))
        key = np.repeat(lang.indices.to_numpy().astype(np.int64), count) * len(rank) + rank[words.indices.to_numpy()]
        order = np.argsort(key, kind="stable")
        one, found = _numbered(packed, times, order, np.diff(key[order], prepend=-1) > 0, least)
        spelt = pc.utf8_slice_codeunits(words.take(pa.array(one)).dictionary_decode(), 0, -1).cast(pa.string())
        rest = len(found) - len(one)
        spoken = lang.dictionary.take(pa.array(key[one] // len(rank)))
        return found.add_column(0, "phrase", pa.chunked_array([spelt, pa.nulls(rest, spelt.type)])).add_column(
            0, "lang", pa.chunked_array([spoken, pa.nulls(rest, spoken.type)]))

    return words


def _frequent_pairs(least: int):
    """Frequent phrases by the numbers of the two that overlap in them."""

    def pairs(packed: pa.Table) -> pa.Table:
        parts = [_numbers(_unpack(d, size), n, "<u4", "<i8", "<i8")
                 for d, size, n in zip(packed["data"], packed["size"].to_pylist(), packed["count"].to_pylist(), strict=True)]
        times, first, following = (np.concatenate(p) for p in zip(*parts, strict=True))
        order = np.lexsort((following, first))
        new = (np.diff(first[order], prepend=-1) != 0) | (np.diff(following[order], prepend=-1) != 0)
        one, found = _numbered(packed, times, order, new, least)
        rest = pa.nulls(len(found) - len(one), pa.int64())
        return found.add_column(0, "next", pa.chunked_array([pa.array(following[one]), rest])).add_column(
            0, "first", pa.chunked_array([pa.array(first[one]), rest]))

    return pairs


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``longest`` words with at least ``least`` occurrences, and the size of each language.

    Returns ``lang, phrase, a`` (words joined by a blank; occurrences, overlapping ones included) and
    ``lang, n`` (occurrences of all words, frequent or not).
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.monotonically_increasing_id().alias("row"))
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    relation = save_work(texts.mapInArrow(_words(buckets), f"{RELATION}, lang string, n long"))
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    in_buckets, numbered = F.col("bucket").isNotNull(), F.col("number").isNotNull()
    counted = save_work(relation.filter(in_buckets).groupBy("bucket").applyInArrow(_frequent_words(least), f"lang string, phrase string, {COUNTED}"))
    level = counted.filter(numbered).select("lang", "phrase", "a", "number")
    found = [level]
    for length in range(2, longest + 1):
        places = relation.filter(~in_buckets).select("stretch", "count", "size", "data").groupBy("stretch")
        numbers = counted.filter(~numbered).select("stretch", "bucket", "count", "data").groupBy("stretch")
        relation = places.cogroup(numbers).applyInArrow(_longer(buckets), RELATION)
        if length < longest:
            relation = save_work(relation)
        counted = relation.filter(in_buckets).groupBy("bucket").applyInArrow(_frequent_pairs(least), f"first long, next long, {COUNTED}")
        if length < longest:
            counted = save_work(counted)
        last = level.select(F.col("number").alias("next"), F.substring_index("phrase", " ", -1).alias("last"))
        level = save_work(
            counted.filter(numbered).select("first", "next", "a", "number")
            .join(level.select("lang", "phrase", F.col("number").alias("first")), "first").join(last, "next")
            .select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "a", "number")
        )
        found.append(level)
    return reduce(DataFrame.unionByName, [f.select("lang", "phrase", "a") for f in found]), totals


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, first: int = FIRST) -> DataFrame:
    """The ``first`` phrases of each language by how much their words stick together.

    ``docs`` has ``lang`` and ``text``; null languages are ``und`` and null texts empty. Pieces of text end at
    ``.,;:!?`` and line ends, words at blanks and tabs; A to Z count as small letters. A phrase of two to
    ``longest`` words occurs ``a`` times, at least ``least``. It may be cut in two after any word; with l and r
    occurrences of the parts, that cut scores floor(2000000 a / (l + r)). The lowest score counts, at ties that of
    the shortest first part. Phrases inside a longer one that has 80 percent of their occurrences are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with n the words of the language; ties rank by more
    occurrences, then by the phrase's bytes. Copies of a document all count. Languages without such a phrase,
    and an empty table, give no rows.
    """
    known, totals = frequent_phrases(docs, least, longest)

    def exact(c):
        return F.col(c).cast("decimal(38,0)")

    parts = F.split("phrase", " ")
    phrases = known.filter(F.contains("phrase", F.lit(" "))).withColumn("parts", parts)
    size = F.size("parts")

    def join(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    # Every shorter phrase of two words or more inside a phrase, with how often the phrase occurs.
    spans = F.expr("filter(flatten(transform(sequence(1, size(parts) - 1), i -> transform(sequence(2, size(parts) - i + 1), "
                   "m -> array_join(slice(parts, i, m), ' ')))), p -> p != phrase)")
    inner = phrases.filter(size > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * exact("longer") < ABSORBED * exact("a")))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("head"), join(F.col("k") + 1, size - F.col("k")).alias("tail"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
        .join(known.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
        .withColumn("score", F.expr(f"({SCALE} * cast(a as decimal(28,0))) div (cast(l as decimal(28,0)) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= first).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
