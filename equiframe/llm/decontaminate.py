"""Benchmark passages in documents, found through shared q-grams and confirmed by alignment.

By the q-gram lemma, a copy of an item of m characters with at most k edits shares at least m - q + 1 - kq of its q-grams
with the item, and all of them lie within k neighbouring diagonals. Each task looks up the q-grams of its texts in an index
of the benchmark, counts hits in overlapping bands of diagonals, and aligns only the regions that reach that count. No text
is shuffled. Texts are compared in lower case with single spaces, as UTF-8 bytes.

Texts can repeat themselves, as dashed lines and tables do. A place is looked up only where its surroundings stand for the
first time in the text, as later ones can hold nothing new.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.rolling import RollingHash
from equiframe.llm.shared import keep_rows, read_table

Q = 12                          # bytes per q-gram
EDIT_SHARE = 0.05               # edits that a copy may have, as a share of the item's length
INDEX_BYTES = 16_000_000        # benchmark text in one index at most; more items are searched block by block
CHUNK_BYTES = 4_000_000         # document text searched at once
_SLOTS = 20                     # bits of the table that tells most q-grams apart from the benchmark's


def _plain(text: str) -> bytes:
    return " ".join(text.lower().split()).encode("utf-8", "replace")


def _grams(data: bytes) -> np.ndarray:
    """Hash of the q-gram at every position."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    return (eight[:-4] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[4:] * np.uint64(0xC2B2AE3D27D4EB4F))


class Index:
    """The q-grams of some benchmark items, with what the lemma demands of each item."""

    def __init__(self, keys: list, texts: list[str]) -> None:
        self.keys = keys
        self.items = [_plain(t) for t in texts]
        size = np.array([len(t) for t in self.items], np.int64)
        self.edits = np.maximum(np.minimum((size * EDIT_SHARE).astype(np.int64), (size - Q) // Q), 0)
        self.needed = size - Q + 1 - self.edits * Q
        self.reach = int((size + self.edits).max(initial=0))    # no copy is longer
        grams = [_grams(t) for t in self.items]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.present = np.zeros(1 << _SLOTS, bool)
        self.present[self.grams >> np.uint64(64 - _SLOTS)] = True

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for every item that a text holds, each pair once."""
        group, size, first = [], 0, 0
        for i, text in enumerate(texts):
            group.append(_plain(text))
            size += len(group[-1])
            if size >= CHUNK_BYTES or i == len(texts) - 1:
                yield from ((first + t, item, edits) for t, item, edits in self._find(group))
                group, size, first = [], 0, i + 1

    def _new_places(self, data: bytes, where: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which of the ascending places ``where`` have surroundings that their text (``begin`` to ``end``) has not had before.

        The surroundings hold every copy that the place can be part of. The first of equal copies keeps all its places.
        """
        rolling = RollingHash()
        rolling.read(np.frombuffer(data, np.uint8))
        low, high = np.maximum(where - self.reach, begin), np.minimum(where + self.reach, end)
        around = np.column_stack([begin, where - low, high - where, rolling.of(low, high).view(np.int64)])
        _, first = np.unique(np.ascontiguousarray(around).view("V32").ravel(), return_index=True)
        return np.sort(first)

    def _find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        # A line feed never occurs in plain texts, so no q-gram spans two of them.
        data = b"\n".join(texts)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        grams = _grams(data)
        where = np.flatnonzero(self.present[grams >> np.uint64(64 - _SLOTS)])
        low = np.searchsorted(self.grams, grams[where], "left")
        count = np.searchsorted(self.grams, grams[where], "right") - low
        where, low, count = where[count > 0], low[count > 0], count[count > 0]
        if not len(where):
            return
        text = np.searchsorted(starts, where, "right") - 1
        new = self._new_places(data, where, starts[text], starts[text + 1] - 1)
        where, low, count, text = where[new], low[new], count[new], text[new]
        hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, place = self.item[hit], self.place[hit]
        diagonal = np.repeat(where - starts[text], count) - place
        # Bands are two widths long and begin every width, so k neighbouring diagonals lie in one of them.
        band = np.floor_divide(diagonal, self.edits[item] + 1)
        text = np.repeat(text, count)
        regions = np.concatenate([np.column_stack([text, item, band]), np.column_stack([text, item, band - 1])])
        found, region, hits = np.unique(regions, axis=0, return_inverse=True, return_counts=True)
        # The lemma speaks of the item's q-grams: one that several places of the text match counts once.
        likely = (hits >= self.needed[found[:, 1]])[region.ravel()]
        pairs = np.unique(np.column_stack([region.ravel(), np.tile(place, 2)])[likely], axis=0)
        hits = np.bincount(pairs[:, 0], minlength=len(found))
        found = found[hits >= np.maximum(self.needed[found[:, 1]], 1)]
        # Neighbouring bands are one region.
        begins = np.ones(len(found), bool)
        begins[1:] = (np.diff(found, axis=0) != [0, 0, 1]).any(1)
        last = found[np.r_[begins[1:], True][:len(found)], 2]
        best: dict[tuple[int, int], int] = {}
        for (t, i, b), end in zip(found[begins].tolist(), last.tolist()):
            edits = int(self.edits[i])
            if best.get((t, i)) == 0:
                continue
            distance = banded_distance(self.items[i], texts[t], b * (edits + 1) - edits, (end - b) * (edits + 1) + 4 * edits + 2)
            if distance <= edits and distance < best.get((t, i), edits + 1):
                best[t, i] = distance
        yield from ((t, i, d) for (t, i), d in sorted(best.items()))


def banded_distance(item: bytes, data: bytes, begin: int, width: int) -> int:
    """Fewest edits between the item and a stretch of ``data`` along ``width`` diagonals from ``begin`` on."""
    region = data[max(begin, 0):begin + width + len(item)]
    if item in region:
        return 0
    text = np.full(width + len(item), 10, np.uint8)
    text[max(-begin, 0):max(-begin, 0) + len(region)] = np.frombuffer(region, np.uint8)
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, char in enumerate(item):
        new = row + (text[i:i + width] != char)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def benchmark_indexes(benchmark: DataFrame, text: str = "text", key: str = "item_id") -> list[Index]:
    """Indexes over all items, each of at most about ``INDEX_BYTES`` (or one item).

    Items shorter than a q-gram and missing texts prove nothing and are left out.
    """
    items = (benchmark.select(F.col(key).alias("key"), F.col(text).alias("text"))
             .where(F.octet_length("text") >= Q).dropDuplicates())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // INDEX_BYTES)
    block = F.pmod(F.xxhash64("text"), F.lit(max(blocks, 1)))
    found = []
    for b in range(blocks):
        rows = items.where(block == b).orderBy("key", "text").collect()
        found.append(Index([r["key"] for r in rows], [r["text"] for r in rows]))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item_key: str = "item_id") -> DataFrame:
    """``key``, ``item_id`` and ``edits`` for each benchmark item that a document holds with few enough edits.

    Documents without a benchmark item have no row; missing and empty texts hold none. Repeated documents each have their
    rows, and items with equal text are all named.
    """
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"key {kind}, item_id {item_kind}, edits int"
    plain = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = None
    for index in benchmark_indexes(benchmark, key=item_key):
        part = plain.mapInPandas(_search(docs.sparkSession.sparkContext.broadcast(index)), schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("key", key)


def _search(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            rows = list(index.find(list(batch["text"])))
            if rows:
                yield pd.DataFrame({"key": batch["key"].iloc[[t for t, _, _ in rows]].to_numpy(),
                                    "item_id": [index.keys[i] for _, i, _ in rows], "edits": [d for _, _, d in rows]})

    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in benchmark_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def judge(shared=shared):
            def accepts(texts: list[str]) -> list[bool]:
                leaking = {t for t, _, _ in shared.value.find(texts)}
                return [i not in leaking for i in range(len(texts))]
            return accepts

        docs = keep_rows(docs, text, judge)
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
