"""Finds the languages that a text mixes, and in which proportions.

Frequencies of letter runs (four bytes, hashed) are counted for each language over all labelled
texts. A document is cut into short blocks; each block has a likelihood under each language. For a
set of languages, expectation-maximisation finds the proportions that make the blocks likeliest. The
set grows by one language at a time as long as the likelihood gains more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from landtake.llm.labelled import part
from landtake.llm.wordarrays import buffers, slices
from landtake.session import ship_package

GRAM_BITS = 15
BLOCK_BYTES = 64
#: Rounds of expectation-maximisation for each set of languages.
ROUNDS = 12
#: Log likelihood that one more language must gain, for each doubling of the text's blocks and at first.
PENALTY = 4.0
UNKNOWN = "und"
#: Letters in lower case, other ASCII as spaces, bytes of other letters as they are.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def grams(data: np.ndarray) -> np.ndarray:
    """Hash of the letter run that starts at each byte; the last three have none."""
    b = _FOLD[data]
    h = ((b[:-3] * np.uint32(31) + b[1:-2]) * np.uint32(0x01000193) + b[2:-1]) * np.uint32(0x01000193) + b[3:]
    return (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def _inner(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter runs, and a mask of those that lie in one text."""
    codes = grams(data) if len(data) > 3 else np.zeros(0, dtype=np.uint32)
    inside = np.ones(len(codes) + 3, dtype=bool)
    edges = offsets[1:] - offsets[0]
    for back in (1, 2, 3):
        inside[np.maximum(edges[edges > 0] - back, 0)] = False
    return codes, inside[: len(codes)]


@dataclass
class Model:
    languages: list[str]
    log_likelihood: np.ndarray  # language, letter run


def train(docs: DataFrame) -> Model:
    """Counts letter runs of all rows with ``text`` and ``lang``; rows with a null in either don't count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(1)).to_pylist():
                data, offsets = buffers(batch.column(0).filter(pc.equal(batch.column(1), lang)))
                own = counts.setdefault(lang, np.zeros(1 << GRAM_BITS, dtype=np.int64))
                for i, j in slices(offsets):
                    codes, inside = _inner(data[offsets[i] : offsets[j]], offsets[i : j + 1])
                    own += np.bincount(codes[inside], minlength=1 << GRAM_BITS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "gram": pa.array(used, pa.int64()), "n": pa.array(own[used], pa.int64())})

    ship_package(docs.sparkSession)
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    rows = known.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    counts = np.zeros((len(languages), 1 << GRAM_BITS))
    if languages:
        at = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
        counts[at, rows["gram"].to_numpy()] = rows["n"].to_numpy()
    smooth = counts + 0.5
    return Model(languages, np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32))


def proportions(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the proportion of each language; languages outside the chosen set have 0."""
    n, many = len(offsets) - 1, len(model.languages)
    offsets = offsets - offsets[0]
    codes, inside = _inner(data, offsets)
    # Every text has blocks of its own, so its result doesn't depend on its neighbours.
    count = -(-np.maximum(np.diff(offsets) - 3, 0) // BLOCK_BYTES)
    if not count.any():
        return np.full((n, many), 1 / many)
    text = np.repeat(np.arange(n), count)
    edges = offsets[text] + BLOCK_BYTES * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    blocks = np.stack([np.add.reduceat(np.where(inside, row[codes], 0), edges) for row in model.log_likelihood], 1)
    blocks = blocks.astype(np.float64) * 0.25  # runs overlap: four tell about as much as one
    top = blocks.max(1)
    likely = np.exp(blocks - top[:, None])
    many_blocks = np.maximum(np.bincount(text, minlength=n), 1)

    def per_text(v):
        return np.bincount(text, v, minlength=n)

    alone = np.stack([per_text(blocks[:, k]) for k in range(many)], 1)
    best = alone.argmax(1)
    chosen = np.zeros((n, many), dtype=bool)
    chosen[np.arange(n), best] = True
    result, reached = chosen.astype(float), alone.max(1)
    order = np.argsort(-per_language(likely, text, n), axis=1)
    active = np.ones(n, dtype=bool)
    for _ in range(many - 1):
        # The next language of each text: the most likely one that isn't in its set yet.
        free = ~np.take_along_axis(chosen, order, 1)
        more = order[np.arange(n), free.argmax(1)]
        trial = chosen.copy()
        trial[np.arange(n), more] = True
        own = np.flatnonzero(active[text])
        share = trial / trial.sum(1, keepdims=True)
        for _ in range(ROUNDS):
            weight = share[text[own]] * likely[own]
            weight /= np.maximum(weight.sum(1, keepdims=True), 1e-300)
            share = np.stack([np.bincount(text[own], weight[:, k], minlength=n) for k in range(many)], 1) / many_blocks[:, None]
        total = np.bincount(text[own], np.log(np.maximum((share[text[own]] * likely[own]).sum(1), 1e-300)) + top[own], minlength=n)
        active &= total - reached > PENALTY + PENALTY / 4 * np.log2(many_blocks)
        if not active.any():
            break
        chosen[active], result[active], reached[active] = trial[active], share[active], total[active]
    result[count == 0] = 1 / many
    return result


def per_language(likely: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sums over each text's blocks of the share that each language has in a block."""
    share = likely / likely.sum(1, keepdims=True)
    return np.stack([np.bincount(text, s, minlength=n) for s in share.T], 1)


def detect(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs``, then lang_pred and score, the main language and its proportion.

    ``languages`` maps each language of the chosen set to its proportion. Texts that are null or have
    no letter are ``und`` with score 0, as are all texts if the model knows no language. Texts of less than
    four bytes tell nothing: all languages have equal proportions. Of equal proportions the first language
    by name wins. Existing columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "languages")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "languages": F.lit(None).cast("map<string,double>")})
    text = docs.columns.index("text")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(text))
            parts = [proportions(model, data[offsets[i] : offsets[j]], offsets[i : j + 1]) for i, j in slices(offsets)]
            yield batch.append_column("_shares", pa.array(list(np.concatenate(parts)) if parts else [], pa.list_(pa.float64())))

    names = F.array(*map(F.lit, model.languages))
    best = F.array_max("_shares")
    mixed = F.map_filter(F.map_from_arrays(names, "_shares"), lambda _, share: share > 0)

    def when(value, other):
        return F.when(F.col("_letters"), value).otherwise(other)

    return (
        docs.mapInArrow(found, StructType([*docs.schema, StructField("_shares", ArrayType(DoubleType()))])).withColumn("_letters", has_letter)
        .withColumns({
            "lang_pred": when(F.element_at(names, F.array_position("_shares", best).cast("int")), F.lit(UNKNOWN)),
            "score": when(F.least(best, F.lit(1.0)), F.lit(0.0)),
            "languages": when(mixed, F.lit(None)),
        }).drop("_shares", "_letters")
    )


def held_out() -> Column:
    """Documents that the language model doesn't learn from."""
    return part(4) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.filter(F.coalesce(part(4) != 2, F.lit(True))))
    found = detect(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "languages")
