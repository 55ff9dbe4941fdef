"""Scores texts for toxicity, also where words are disguised.

Disguises (digits and signs for letters, letters set apart, letters repeated) are noise on a channel:
each suspicious stretch becomes a lattice of what every character may stand for, and a Viterbi search
under a character language model of the corpus finds the likeliest original. Restored words are
scored with all others. The score comes from words and word beginnings that labelled toxic texts have
far more often than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from landtake.llm.labelled import part, sample
from landtake.llm.wordarrays import Words, buffers, mixed, slices
from landtake.session import save_work, ship_package

#: Labelled documents that word weights are learned from, at most about so many.
TRAINING_DOCUMENTS = 24_000
THRESHOLD = 0.3
#: What a sign may stand for in a disguised word.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t"}
#: Log probability that a writer replaces a letter by a sign, or repeats one.
NOISE, REPETITION = -1.0, -3.0
#: Letters of a word's beginning that count as a feature besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Log likelihood ratio from which a feature counts: above the chance of the best of a million.
EVIDENCE = 16.0
_FOLD = np.zeros(256, dtype=np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(1, 27)
_FOLD[128:] = 27 + np.arange(128) % 37
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = _FOLD > 0
_SIGN = np.zeros(256, dtype=bool)
_SIGN[np.frombuffer("".join(SIGNS).encode(), dtype=np.uint8)] = True
#: Signs that stand for a letter also at a word's end, where an exclamation mark is one.
_CLOSING_SIGN = _SIGN.copy()
_CLOSING_SIGN[ord("!")] = False


def count_letters(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, over all texts: 64 x 64 x 64.

    Letters are folded bytes, 0 is whatever stands between words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(64**3, dtype=np.int64)
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            for i, j in slices(offsets):
                c = _FOLD[data[offsets[i] : offsets[j]]].astype(np.int32)
                if len(c) > 2:
                    total += np.bincount(c[:-2] * 4096 + c[1:-1] * 64 + c[2:], minlength=64**3)
        used = np.flatnonzero(total)
        yield pa.record_batch({"run": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    ship_package(docs.sparkSession)
    rows = docs.select("text").mapInArrow(counted, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(64**3)
    n[rows["run"].to_numpy()] = rows["n"].to_numpy()
    n = n.reshape(64, 64, 64)
    pairs = (n.sum(0) + 0.1) / (n.sum((0, 1)).sum() + 0.1)
    pairs /= pairs.sum(1, keepdims=True)
    return np.log((n + 2 * pairs[None]) / (n.sum(2, keepdims=True) + 2))


def _reach(paths: dict[tuple[int, int], tuple[float, str]], state: tuple[int, int], score: float, letters: str) -> None:
    """Keeps the likelier of two readings that end alike."""
    if state not in paths or paths[state][0] < score:
        paths[state] = (score, letters)


def restore(text: str, model: np.ndarray) -> str:
    """The likeliest original of a disguised stretch, in lower case letters and with spaces between words.

    Every character is itself, a letter that its sign stands for, a repetition of the letter before,
    or a separator that is left out or ends a word. Among all readings, the language model chooses.
    """
    text = text.lower()
    paths = {(0, 0): (0.0, "")}
    closing = len(text.rstrip("!?.,;:"))
    for i, char in enumerate(text):
        signs = SIGNS.get(char, "")
        readings = [(c, NOISE) for c in signs] if signs else [(char, 0.0)] if char.isalpha() else []
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, letters) in paths.items():
            if not readings or i >= closing:
                _reach(after, (a, b), score, letters)
                if b:
                    _reach(after, (b, 0), score + model[a, b, 0], letters + " ")
            for letter, cost in readings:
                before, last, likely = a, b, score + cost
                for c in _FOLD[list(letter.encode("utf-8"))].tolist():
                    likely += model[before, last, c]
                    before, last = last, c
                _reach(after, (before, last), likely, letters + letter)
                if letters[-1:] == letter:
                    _reach(after, (a, b), score + REPETITION, letters)
        paths = after
    return max((score + (model[a, b, 0] if b else 0.0), letters) for (a, b), (score, letters) in paths.items())[1].strip()


def _stretches(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of words, or runs of single letters, that may be disguised."""
    letter, n = _LETTER[data], len(data)
    odd = np.zeros(n, dtype=bool)
    if n > 2:
        odd[:-1] = _SIGN[data[:-1]] & letter[1:]
        odd[1:] |= _CLOSING_SIGN[data[1:]] & letter[:-1]
        low = _LOWER[data]
        odd[2:] |= (low[2:] == low[1:-1]) & (low[1:-1] == low[:-2]) & letter[2:] & (data[2:] < 128)
    first_byte = (data & 0xC0) != 0x80
    chars = np.flatnonzero(first_byte)
    # Words with letters set apart inside, as s-t-u-p-i-d.
    if len(chars) > 6:
        c = letter[chars]
        odd[chars[:-6]] |= c[:-6] & c[2:-4] & c[4:-2] & c[6:] & ~(c[1:-5] | c[3:-3] | c[5:-1])
    odd_before = np.concatenate([[0], np.cumsum(odd)])
    suspicious = odd_before[words.ends] > odd_before[words.starts]
    chars_before = np.concatenate([[0], np.cumsum(first_byte)])
    single = (chars_before[words.ends] - chars_before[words.starts] == 1) & letter[words.starts]
    rows = words.rows
    joined = single[1:] & single[:-1] & (rows[1:] == rows[:-1])
    begins = single & ~np.concatenate([[False], joined])
    run = np.cumsum(begins) - 1
    length = np.bincount(run[single], minlength=run[-1] + 1 if len(run) else 0) if single.any() else np.zeros(0, int)
    first = np.flatnonzero(begins)
    long = length > 1
    alone = suspicious.copy()
    alone[single] = False
    starts = np.concatenate([words.starts[alone], words.starts[first[long]]])
    ends = np.concatenate([words.ends[alone], words.ends[first[long] + length[long] - 1]])
    return starts, ends


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and word beginning, without signs around it and in lower case."""
    bare = np.where(_LETTER[data], _LOWER[data], np.uint8(32))
    words = Words(bare, offsets)
    rows, length, out = words.rows, words.ends - words.starts, [words.hashes >> np.uint64(16)]
    texts = [rows]
    for k in BEGINNINGS:
        longer = np.flatnonzero(length > k)
        begins = words.beginnings(longer, k)
        out.append(begins >> np.uint64(16))
        texts.append(rows[longer])
    return np.concatenate(texts), np.concatenate(out).astype(np.int64)


def restored_features(data: np.ndarray, offsets: np.ndarray, model: np.ndarray, known: dict[bytes, str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the texts, with those of disguised words as they were meant."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    text, features = _features(data, offsets)
    starts, ends = _stretches(data, Words(data, offsets))
    if len(starts):
        meant = []
        for i, j in zip(starts.tolist(), ends.tolist(), strict=True):
            odd = data[i:j].tobytes()
            if odd not in known:
                if len(known) > 100_000:
                    known.clear()
                known[odd] = restore(odd.decode("utf-8", "ignore"), model)
            meant.append(known[odd])
        more_text, more = _features(*buffers(pa.array(meant, pa.string())))
        text = np.concatenate([text, (np.searchsorted(offsets, starts, side="right") - 1)[more_text]])
        features = np.concatenate([features, more])
    return text, features


@dataclass
class Model:
    letters: np.ndarray
    base: float = 0.0  # share of toxic texts among those without any telling feature
    features: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    shares: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def score(self, data: np.ndarray, offsets: np.ndarray, known: dict[bytes, str]) -> np.ndarray:
        """Probability that each text is toxic: its telling features are independent causes."""
        text, features = restored_features(data, offsets, self.letters, known)
        clean = np.full(len(offsets) - 1, np.log1p(-self.base))
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            told = self.features[at] == features
            clean += np.bincount(text[told], np.log1p(-self.shares[at[told]]), minlength=len(clean))
        return 1 - np.exp(clean)


def without_copies(training: DataFrame) -> DataFrame:
    """One of each group of copies and near copies; else all words of a copied toxic text look telling.

    Texts of which one of three samples of their runs of five words agrees are taken for copies.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            for i, j in slices(offsets):
                words = Words(data, offsets[i : j + 1])
                runs, whole = words.runs(5)
                rows = words.rows[whole]
                out = [batch.column(0)[i:j], batch.column(1)[i:j]]
                for seed in (1, 2, 3):
                    least = np.full(j - i, np.iinfo(np.uint64).max)
                    np.minimum.at(least, rows, mixed(runs[whole] + np.uint64(seed)))
                    short = np.setdiff1d(np.arange(j - i), rows)
                    least[short] = mixed(words.bounds[short].astype(np.uint64) * np.uint64(3) + words.offsets[short].astype(np.uint64))
                    out.append(pa.array(least.view(np.int64)))
                yield pa.record_batch(out, names=["text", "y", "a", "b", "c"])

    marked = training.mapInArrow(signed, "text string, y int, a long, b long, c long")
    for sign in ("a", "b", "c"):
        marked = marked.groupBy(sign).agg(F.min(F.struct("text", "y", "a", "b", "c")).alias("t")).select("t.*")
    return marked.select("text", "y")


def train(corpus: DataFrame, training: DataFrame) -> Model:
    """Learns letters from all texts of ``corpus``, and telling words from ``text`` and ``y`` of ``training``."""
    letters = count_letters(corpus)
    training = save_work(without_copies(training))
    shared = corpus.sparkSession.sparkContext.broadcast(letters)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, str] = {}
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            y = batch.column(1).to_numpy(zero_copy_only=False)
            for i, j in slices(offsets):
                text, features = restored_features(data, offsets[i : j + 1], shared.value, known)
                order = np.lexsort([text, features])
                text, features = text[order], features[order]
                once = np.ones(len(text), dtype=bool)
                once[1:] = (np.diff(text) != 0) | (np.diff(features) != 0)
                names, first = np.unique(features[once], return_index=True)
                if len(names):
                    toxic = np.add.reduceat(y[i:j][text[once]].astype(np.int64), first)
                    yield pa.record_batch({"feature": names, "toxic": toxic, "texts": np.diff(first, append=int(once.sum()))})

    totals = training.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    if not totals[1] or totals[0] == totals[1]:
        return Model(letters, float((totals[1] + 0.5) / (totals[0] + 1)) if totals[0] else 0.0)
    usual = totals[1] / totals[0]
    least = min(EVIDENCE, 4 + float(np.log(totals[0])))
    n, k = F.col("texts"), F.col("toxic")
    evidence = k * F.log(k / n / usual) + F.when(n > k, (n - k) * F.log((n - k) / n / (1 - usual))).otherwise(0.0)
    telling = (
        training.mapInArrow(counted, "feature long, toxic long, texts long").groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter((k > 1) & (k > 0.75 * n) & (evidence > least))
        .select("feature", F.least((k + usual) / (n + 1), F.lit(0.995)).alias("share")).toArrow()
    )
    order = np.argsort(telling["feature"].to_numpy())
    return Model(letters, 0.01, telling["feature"].to_numpy()[order], telling["share"].to_numpy()[order])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability that a text is toxic.

    A null text scores as an empty one, which has no telling word. An existing column named score is
    replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    column = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, str] = {}
        for batch in batches:
            data, offsets = buffers(batch.column(column))
            parts = [shared.value.score(data, offsets[i : j + 1], known) for i, j in slices(offsets)]
            yield batch.append_column("score", pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64()))

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; those in part 2 of 4 took no part in learning the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    model = train(docs, sample(docs, labels, "toxic", part(4) != 2, TRAINING_DOCUMENTS))
    return score(docs, model).select(
        "doc_id", F.coalesce(part(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
