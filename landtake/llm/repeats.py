"""Removes passages that already occurred earlier, by fixed-block anchors.

Every window of ``2 * BLOCK`` words holds a whole block of its document's fixed, non-overlapping
grid. So if a window occurs twice, the grid block inside the first occurrence equals a rolling block
inside the second. First the grid blocks are the index that all rolling blocks probe; only windows
around a hit are candidates. Then candidates are compared whole, and those that are not the first of
their kind are joined to maximal repeated passages.

Documents are dealt to chunks of about two megabytes. Blocks and windows are reduced to distinct
hashes within a chunk before they are shuffled, so a passage that a third of all documents share
adds one entry a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake.llm.wordarrays import Words, buffers, five, from_five, mixed
from landtake.session import ship_package

#: Words of a grid block; windows have twice as many.
BLOCK = 10
CHUNK_BYTES = 2 << 20
#: Text behind the hashes that meet in one task.
BUCKET_BYTES = 12 << 20
#: Bits of a block's hash that are kept besides its bucket. Two more bits tell of the block's uses.
KEPT_BITS = 38
ON_GRID, SEVERAL = 1, 2
ENTRIES = "bucket long, chunk long, hashes binary, docs binary, doc binary"
FOUND = "chunk long, bucket long, hashes binary"


def _ordered(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("_order", "ascending"), ("_text_hash", "ascending")])


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of rolling blocks and of windows, each with a mask of those inside one text."""
    block, whole = words.runs(BLOCK)
    window = np.zeros_like(block)
    window[: len(block) - BLOCK] = mixed(block[: len(block) - BLOCK] * np.uint64(3) + block[BLOCK:])
    fits = np.zeros_like(whole)
    fits[: len(block) - BLOCK] = whole[BLOCK:] & (words.rows[BLOCK:] == words.rows[: len(block) - BLOCK])
    return block, whole, window, fits


def _cut(hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Ranges of sorted hashes with the same leading bits."""
    if not len(hashes):
        return []
    buckets = (hashes >> np.uint64(63 - bits)).astype(np.int64)
    at = np.flatnonzero(np.diff(buckets, prepend=-1))
    return list(zip(buckets[at].tolist(), at.tolist(), [*at[1:].tolist(), len(hashes)], strict=True))


def _probe(bits: int):
    """Distinct rolling blocks of a chunk, by bucket."""
    low = np.uint64(63 - bits - KEPT_BITS)

    def probe(docs: pa.Table) -> pa.Table:
        docs = _ordered(docs)
        words = Words(*buffers(docs["text"]))
        block, whole, *_ = _windows(words)
        on_grid = (np.arange(len(block)) - words.bounds[words.rows]) % BLOCK == 0
        entries = np.sort((((block >> np.uint64(1)) >> low) << np.uint64(1) | on_grid)[whole])
        first = np.flatnonzero(np.diff(entries >> np.uint64(1), prepend=~np.uint64(0)) != 0)
        count = np.diff(first, append=len(entries))
        last = entries[first + count - 1]  # on the grid, if any of them is
        key = last >> np.uint64(1)
        flags = (last & np.uint64(1)) * np.uint64(ON_GRID) + (count > 1) * np.uint64(SEVERAL)
        value = (key & np.uint64((1 << KEPT_BITS) - 1)) << np.uint64(2) | flags
        chunk = docs["_chunk"][0].as_py()
        cuts = _cut(key << low, bits)
        return _entries([(b, chunk, five(value[i:j]), b"", b"") for b, i, j in cuts])

    return probe


def _entries(rows: list[tuple]) -> pa.Table:
    names = [c.split() for c in ENTRIES.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.table({n: pa.array(c, kinds[k]) for (n, k), c in zip(names, columns, strict=True)})


def _found(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.table({n: pa.array(c, k) for n, c, k in zip(
        ("chunk", "bucket", "hashes"), columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)})


def _back(entries: pa.Table, parts: list[np.ndarray], hit: np.ndarray, pack) -> pa.Table:
    """For each chunk, its entries that were hit."""
    rows, at = [], 0
    for chunk, bucket, part in zip(entries["chunk"].to_pylist(), entries["bucket"].to_pylist(), parts, strict=True):
        if (own := part[hit[at : at + len(part)]]).size:
            rows.append((chunk, bucket, pack(own)))
        at += len(part)
    return _found(rows)


def _match(entries: pa.Table) -> pa.Table:
    """Blocks that occur more than once, at least once on the grid."""
    parts = [from_five(h) for h in entries["hashes"].to_pylist()]
    values = np.concatenate(parts)
    order = np.argsort(values >> np.uint64(2), kind="stable")
    ranked = values[order]
    first = np.flatnonzero(np.diff(ranked >> np.uint64(2), prepend=~np.uint64(0)) != 0)
    count = np.diff(first, append=len(ranked))
    flags = np.bitwise_or.reduceat(ranked & np.uint64(3), first)
    good = ((flags & np.uint64(ON_GRID)) > 0) & ((count > 1) | ((flags & np.uint64(SEVERAL)) > 0))
    hit = np.zeros(len(values), dtype=bool)
    hit[order] = np.repeat(good, count)
    return _back(entries, parts, hit, five)


def _candidates(bits: int, window_bits: int):
    """Distinct windows around hits in a chunk, each with the document of its first place."""
    low = np.uint64(63 - bits - KEPT_BITS)

    def candidates(docs: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(hits):
            return _entries([])
        docs = _ordered(docs)
        words = Words(*buffers(docs["text"]))
        block, whole, window, fits = _windows(words)
        known = np.concatenate([
            np.uint64(b) << np.uint64(KEPT_BITS) | from_five(h) >> np.uint64(2)
            for b, h in zip(hits["bucket"].to_pylist(), hits["hashes"].to_pylist(), strict=True)
        ])
        hit = np.isin((block >> np.uint64(1)) >> low, known) & whole
        upto = np.concatenate([[0], np.cumsum(hit)])
        near = np.minimum(np.arange(len(block)) + BLOCK + 1, len(block))
        at = np.flatnonzero(fits & (upto[near] > upto[:-1]))
        hashes, first = np.unique(window[at] >> np.uint64(1), return_index=True)
        rows = words.rows[at[first]]
        ids = docs["_order"].to_numpy()
        chunk, out = docs["_chunk"][0].as_py(), []
        for b, i, j in _cut(hashes, window_bits):
            own = np.argsort(rows[i:j], kind="stable")
            used, doc = np.unique(rows[i:j][own], return_inverse=True)
            out.append((b, chunk, hashes[i:j][own].astype("<u8").tobytes(), ids[used].astype("<i8").tobytes(),
                        doc.astype("<u4").tobytes()))
        return _entries(out)

    return candidates


def _later(entries: pa.Table) -> pa.Table:
    """Windows of a chunk that an earlier document of another chunk has too."""
    parts = [np.frombuffer(h, dtype="<u8") for h in entries["hashes"].to_pylist()]
    doc = np.concatenate([
        np.frombuffer(d, dtype="<i8")[np.frombuffer(i, dtype="<u4")]
        for d, i in zip(entries["docs"].to_pylist(), entries["doc"].to_pylist(), strict=True)
    ])
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    first = np.flatnonzero(np.diff(values[order], prepend=~np.uint64(0)) != 0)
    earliest = np.repeat(np.minimum.reduceat(doc[order], first), np.diff(first, append=len(values)))
    later = np.zeros(len(values), dtype=bool)
    later[order] = doc[order] > earliest
    return _back(entries, parts, later, lambda h: h.astype("<u8").tobytes())


def _keep(docs: pa.Table, later: pa.Table) -> pa.Table:
    """The documents of a chunk without their repeated passages."""
    docs = _ordered(docs)
    words = Words(*buffers(docs["text"]))
    _, _, window, fits = _windows(words)
    at = np.flatnonzero(fits)
    hashes, first, place = np.unique(window[at] >> np.uint64(1), return_index=True, return_inverse=True)
    repeated = first[place] != np.arange(len(at))
    if len(later):
        repeated |= np.isin(hashes, np.concatenate([np.frombuffer(h, dtype="<u8") for h in later["hashes"].to_pylist()]))[place]
    covers = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(covers, at[repeated], 1)
    np.add.at(covers, at[repeated] + 2 * BLOCK, -1)
    kept = np.cumsum(covers)[:-1] == 0

    # A removed word goes with the white space behind it; all other bytes stay.
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    behind = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[words.rows + 1])
    change = np.zeros(len(words.data) + 1, dtype=np.int64)
    change[words.starts[~kept]] += 1
    change[behind[~kept]] -= 1
    stays = np.cumsum(change)[:-1] == 0
    offsets = np.concatenate([[0], np.cumsum(stays)])[words.offsets]
    text = pa.Array.from_buffers(pa.large_string(), len(docs), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[stays])])
    n_words = np.diff(words.bounds)
    docs = docs.set_column(docs.column_names.index("text"), "text", text.cast(docs.schema.field("text").type))
    docs = docs.append_column("n_words", pa.array(n_words, pa.int64()))
    docs = docs.append_column("n_removed", pa.array(n_words - np.diff(kept_before[words.bounds]), pa.int64()))
    return docs.drop_columns(["_order", "_text_hash", "_chunk"])


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the words of any 20-word window that also starts earlier.

    Earlier is a smaller ``doc_id``, or an earlier place in the same document; windows are judged on
    the texts as given. Returns all columns, ``text`` without the removed words and the white space
    behind each, and n_words and n_removed. All else in a text stays as it is. A null text has no words
    and becomes an empty one. Rows without an id come after all others, in an order by their text; of
    rows that share an id, the one whose text has the smaller hash comes first. An empty table gives no
    rows.

    The chunks are the only copy of the texts that is shuffled, once for all three readers.
    """
    ship_package(docs.sparkSession)
    clash = {"n_words", "n_removed"} & set(docs.columns)
    docs = docs.drop(*clash)
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = total // CHUNK_BYTES + 1
    bits = max(4, int(total // BUCKET_BYTES).bit_length())
    text_hash = F.xxhash64("text")
    order = F.coalesce(F.col("doc_id").cast("long"), F.shiftright(text_hash, 2).bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1)))
    docs = docs.withColumns({"_order": order, "_text_hash": text_hash})
    docs = docs.withColumn("_chunk", F.pmod(F.xxhash64("_order"), F.lit(chunks)))
    by_chunk = docs.groupBy("_chunk")
    blocks = by_chunk.applyInArrow(_probe(bits), ENTRIES)
    hits = blocks.groupBy("bucket").applyInArrow(_match, FOUND)
    windows = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(_candidates(bits, bits), ENTRIES)
    later = windows.groupBy("bucket").applyInArrow(_later, FOUND)
    schema = docs.drop("_order", "_text_hash", "_chunk").schema.add("n_words", "long").add("n_removed", "long")
    return by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(_keep, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses, and a checksum of the words it keeps, joined by one space."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    joined = F.trim(F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    kept = F.sha2(joined.cast("binary"), 256).alias("kept_sha256")
    return drop_repeats(docs).select("doc_id", "n_words", "n_removed", kept)
