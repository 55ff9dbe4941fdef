"""Packs tokenised documents into fixed-size training sequences.

Every task packs its own rows online with a fixed number of open windows: a document goes whole
into the fullest window that still has room for it. When none has, the fullest window is topped up
with the head of the document and emitted, and the rest of the document is placed the same way.
So emitted windows are full, few documents are cut, and a task never holds more than its open
windows. At the end of a task the open windows are merged; what is left, less than one window a
task, is merged across groups of tasks.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake.session import save_work, ship_package

WINDOW = 2048
OPEN_WINDOWS = 16
END_OF_DOCUMENT = 1
#: Tasks whose leftovers are merged together: at most so many windows meet in one task.
MERGED_TASKS = 1024
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space next to other white space.
WHITE = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
BESIDE_SPACE = ["  ", *(f" {w}" for w in WHITE), *(f"{w} " for w in WHITE)]
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, open boolean"
)


class Encoder:
    """Token ids of texts under one byte-level BPE vocabulary.

    ``name.json`` defines the ids. When ``name.tiktoken`` with the same vocabulary lies beside it,
    it encodes ordinary text, at several times the speed; texts that spell a special token always
    take the defining file. No token spans the place before a lone space, so the ids of a word with
    its space are remembered, for a bounded number of words.
    """

    REMEMBERED = 500_000

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.exact = Tokenizer.from_file(path)
        self.special = [t.content for t in self.exact.get_added_tokens_decoder().values()]
        self.fast = None
        self.words: dict[str, bytes] = {}
        ranks = os.path.splitext(path)[0] + ".tiktoken"
        if os.path.exists(ranks):
            import tiktoken

            with open(ranks, "rb") as lines:
                table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def _ordinary(self, text: str) -> bytes:
        ids = array("I", self.fast.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word after a space; a full stop or comma after letters is a token of its own."""
        if len(self.words) >= self.REMEMBERED:
            self.words.clear()
        if word[-1] in ".," and (letters := word[:-1]).isalpha():
            ids = (self.words.get(letters) or self._word(letters)) + self._ordinary(word[-1])
        else:
            ids = self._ordinary(f" {word}")
        self.words[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned 32-bit little-endian numbers."""
        if self.fast is None or any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if text[-1:] == " " or any(pair in text for pair in BESIDE_SPACE):
            return self._ordinary(text)
        first, *words = text.split(" ")
        known = self.words
        return self._ordinary(first) + b"".join([known.get(w) or self._word(w) for w in words])


class Windows:
    """A bounded set of open windows; ``full`` collects the pieces of emitted ones."""

    def __init__(self, size: int, most: int, first_id: int) -> None:
        self.size, self.most, self.next_id = size, most, first_id
        self.open: list[list] = []  # [used, pieces]
        self.full: list[tuple] = []

    def _put(self, window: list, piece: tuple) -> None:
        window[1].append(piece)
        window[0] += len(piece[3])
        if window[0] == self.size:
            self.open.remove(window)
            self.close(window, False)

    def close(self, window: list, still_open: bool) -> None:
        offset = 0
        for doc_id, start, total, ids in window[1]:
            self.full.append((doc_id, start, len(ids), total, self.next_id, offset, ids.tobytes(), still_open))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids):
            if len(ids) >= self.size:
                taken = self.size
                self.close([taken, [(doc_id, start, total, ids[:taken])]], False)
            else:
                fitting = [w for w in self.open if w[0] + len(ids) <= self.size]
                if fitting:
                    taken = len(ids)
                    self._put(max(fitting, key=lambda w: w[0]), (doc_id, start, total, ids))
                elif len(self.open) < self.most:
                    taken = len(ids)
                    self.open.append([0, []])
                    self._put(self.open[-1], (doc_id, start, total, ids))
                else:
                    fullest = max(self.open, key=lambda w: w[0])
                    taken = self.size - fullest[0]
                    self._put(fullest, (doc_id, start, total, ids[:taken]))
            ids, start = ids[taken:], start + taken

    def merge(self, still_open: bool) -> None:
        """Pours the open windows into each other; at most one, the last, stays short."""
        left, self.open, most, self.most = self.open, [], self.most, 1
        for _, pieces in sorted(left, key=lambda w: -w[0]):
            for doc_id, start, total, ids in pieces:
                self.add(doc_id, start, total, ids)
        for window in self.open:
            self.close(window, still_open)
        self.open, self.most = [], most

    def take(self) -> pd.DataFrame:
        rows, self.full = self.full, []
        names = [c.split()[0] for c in PIECES.split(", ")]
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"doc_id": "Int64"})


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is its token ids
    and then id 1, so a null or empty text is that id alone. Returns doc_id, start (ids of the
    document before the piece), length, doc_tokens (ids of the whole document), sequence_id, offset
    (place in the sequence, without gaps from 0) and ids (unsigned 32-bit little-endian). Repeated
    rows are packed as often as they occur; an empty table gives no rows. Only the last sequence
    of each ``MERGED_TASKS`` tasks can be short.

    Pieces are written once to a table in the shared work folder, so a lost executor repeats
    single tasks and both readers of that table see the same packing.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = Encoder(tokenizer)
        windows = Windows(window, open_windows, TaskContext.get().partitionId() << 32)
        end = np.uint32(END_OF_DOCUMENT).astype("<u4").tobytes()
        held = 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pandas(windows.take(), schema=_arrow_schema(), preserve_index=False)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.frombuffer(encode(text.as_py() or "") + end, dtype="<u4")
                windows.add(doc_id.as_py(), 0, len(ids), ids)
                held += len(ids)
                if held > 2_000_000:
                    yield out()
                    held = 0
        windows.merge(True)
        yield out()

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        windows = Windows(window, 1, (1 << 62) + (int(key[0]) << 32))
        for p in pieces.sort_values(["sequence_id", "offset"]).itertuples():
            ids = np.frombuffer(p.ids, dtype="<u4")
            windows.open.append([len(ids), [(None if pd.isna(p.doc_id) else p.doc_id, p.start, p.doc_tokens, ids)]])
        windows.merge(False)
        return windows.take()

    ship_package(docs.sparkSession)
    packed = save_work(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(stream, PIECES))
    left = packed.filter("open").withColumn("tasks", F.expr(f"shiftright(sequence_id, 32) div {MERGED_TASKS}"))
    merged = left.groupBy("tasks").applyInPandas(merge, PIECES)
    return packed.filter("not open").unionByName(merged).drop("open")


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in PIECES.split(", "))])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the whole documents table; every piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
