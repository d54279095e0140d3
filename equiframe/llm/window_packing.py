"""Packs the token ids of documents into training windows of one length, with no padding and few cut documents.

Every task packs the documents that it reads, so nothing is shuffled. A document's rest (what is left after whole windows)
goes to the fill level that keeps the sum of squared counts of partly filled windows smallest. This keeps windows of many
levels at hand, so that later documents find one that they fill exactly. Windows that are still open at the end are
filled by cutting documents. What then remains is less than one window, and is cut into lengths that are powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.shared import read_table
from equiframe.llm.word_ids import ID, WordIds

WINDOW = 2048               # tokens in a full window
OPEN_WINDOWS = 8192         # partly filled windows that a task keeps before it fills them by cutting documents
CHUNK_CHARS = 1_000_000     # characters that are turned into ids at once
TASK_BITS = 33              # a task numbers its windows in the lower bits, as monotonically_increasing_id does


class Piece(NamedTuple):
    """A stretch of one document's token ids."""

    key: Any
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID.itemsize

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        """The first ``tokens`` ids, and the others."""
        at = tokens * ID.itemsize
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + tokens, ids=self.ids[at:])


class WindowPacker:
    """Packs pieces one after another. A finished window is a list of pieces, without gaps."""

    def __init__(self, window: int = WINDOW, most_open: int = OPEN_WINDOWS) -> None:
        self.window = window
        self.most_open = most_open
        self.counts = np.zeros(window + 1, np.int64)    # partly filled windows by their level; none at 0 and ``window``
        self.levels: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def level_for(self, length: int) -> int:
        """The level whose next window takes ``length`` more tokens; 0 for a new window. Ties go to the fullest one."""
        here, there = self.counts[1:self.window - length + 1], self.counts[length + 1:]
        # A window that moves from one level to another changes the sum of squares by this much ...
        change = np.where(here > 0, 2 * (there - here) + 2, np.iinfo(np.int64).max)
        fresh = 2 * self.counts[length] + 1
        if not len(change):
            return 0
        if here[-1]:
            change[-1] -= 1     # ... and by one less if it is full then, as full windows don't count.
        best = len(change) - int(np.argmin(change[::-1]))
        return best if change[best - 1] <= fresh else 0

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that are full now."""
        while document.length >= self.window:
            full, document = document.cut(self.window)
            yield [full]
        if not document.length:
            return
        level = self.level_for(document.length)
        pieces = self.levels[level].pop() if level else []
        pieces.append(document)
        self.counts[level] -= level > 0
        level += document.length
        if level == self.window:
            yield pieces
            return
        self.levels[level].append(pieces)
        self.counts[level] += 1
        if self.counts.sum() > self.most_open:
            yield from self.fill()

    def fill(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows with what the emptiest ones hold, cutting documents; at most one stays open."""
        waiting = deque(pieces for level in range(self.window, 0, -1) for pieces in self.levels[level])
        self.levels = [[] for _ in range(self.window + 1)]
        self.counts[:] = 0
        while waiting:
            pieces = waiting.popleft()
            level = sum(piece.length for piece in pieces)
            while level < self.window and waiting:
                source = waiting[-1]
                piece = source.pop()
                if piece.length > self.window - level:
                    piece, rest = piece.cut(self.window - level)
                    source.append(rest)
                if not source:
                    waiting.pop()
                pieces.append(piece)
                level += piece.length
            if level == self.window:
                yield pieces
            else:
                self.levels[level].append(pieces)
                self.counts[level] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """The last windows. The rest that fills no window is cut into powers of two, largest first."""
        yield from self.fill()
        for level in np.flatnonzero(self.counts).tolist():
            pieces = self.levels[level].pop()[::-1]
            self.counts[level] = 0
            while level:
                room = 1 << (level.bit_length() - 1)
                level -= room
                part = []
                while room:
                    piece = pieces.pop()
                    if piece.length > room:
                        piece, rest = piece.cut(room)
                        pieces.append(rest)
                    part.append(piece)
                    room -= piece.length
                yield part


@lru_cache(maxsize=1)
def _worker_ids(definition: Broadcast) -> WordIds:
    """One set of known words per worker process, for all its tasks."""
    return WordIds(definition.value)


def _documents(batches: Iterable[pa.RecordBatch], words: WordIds, end: bytes) -> Iterator[Piece]:
    """Every row as one piece; texts are encoded in groups of about ``CHUNK_CHARS`` characters."""
    def encoded(keys: list, texts: list[str]) -> Iterator[Piece]:
        for key, ids in zip(keys, words.of(texts)):
            yield Piece(key, 0, ids + end, len(ids + end) // ID.itemsize)

    for batch in batches:
        keys, texts, chars = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1)):
            keys.append(key.as_py())
            texts.append(text.as_py())
            chars += len(texts[-1])
            if chars >= CHUNK_CHARS:
                yield from encoded(keys, texts)
                keys, texts, chars = [], [], 0
        yield from encoded(keys, texts)


def pack_windows(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id", window: int = WINDOW,
                 end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a window of at most ``window`` tokens.

    Returns ``key``, ``start`` (ids of the document before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence). A document's ids are those of its text,
    followed by ``end_id``; a missing or empty text has that one alone. Repeated rows are each packed. Sequences hold
    ``window`` tokens or a power of two. Their ids are unique in a run and repeat as long as the input is split alike.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    end = np.array([end_id], ID).tobytes()
    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << TASK_BITS
        packer = WindowPacker(window)
        key_type, rows = None, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            key_column, *numbers = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(key_column, key_type), *[pa.array(n, pa.int64()) for n in numbers]], names)

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field(0).type
                yield batch

        def windows() -> Iterator[list[Piece]]:
            for document in _documents(typed(), _worker_ids(definition), end):
                yield from packer.add(document)
            yield from packer.finish()

        for pieces in windows():
            offset = 0
            for piece in pieces:
                rows.append((piece.key, piece.start, piece.length, zlib.crc32(piece.ids), piece.doc_tokens, sequence, offset))
                offset += piece.length
            sequence += 1
            if len(rows) >= 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    key_type = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"key {key_type}", *[f"{name} long" for name in names[1:]]])
    return (docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
            .mapInArrow(pack, schema).withColumnRenamed("key", key))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_windows(read_table(spark, source_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
