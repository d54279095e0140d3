"""Documents that share most of their five-word shingles, grouped by exact Jaccard similarity.

Every text becomes a set of hashed shingles. Equal sets are one node from then on. A set's shingles are ordered from rare to
frequent, and two sets with similarity 0.8 share one of the first fifth of each (the prefix), so only sets that meet in a
prefix shingle are looked at:

1. Every set that meets others is paired with a few of them. That joins whole families of copies with few comparisons.
2. Sets that still meet across families are points of their shingle counts per hash group. An R-tree over these points finds
   the pairs whose summed coordinate minima, an upper bound of the overlap, allow the similarity. Where very many sets
   meet, they are cut into blocks, and each two blocks whose bounds allow a link have a tree of their own.

Pairs of both kinds whose summed minima are too small are dropped before any set is moved; the others are compared.

All comparisons use the whole sets, and no link between different texts is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe.llm.components import connected_components
from equiframe.llm.rolling import RollingHash, mix
from equiframe.llm.shared import read_table, stored

WORDS = 5                   # words per shingle
GROUPS = 64                 # hash groups of the count vectors
LARGE, FINE = 128, 1024     # sets of this size or more have count vectors of so many groups
CHUNK_BYTES = 2_000_000     # text hashed at once
SLOTS = 1 << 22             # table of frequent shingles
WANTED_SLOTS = 1 << 21      # table of the sets that are needed again
LEAF = 24                   # points in a leaf of the tree
BLOCK = 4_000               # sets in a block of those that meet in one shingle
PAIRS = 200_000             # pairs that a task holds before it passes them on
PARTNERS = 16               # sets that each set is paired with before the search by tree

_PLACE = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Hasher:
    """Shingle sets of texts as sorted arrays of 64-bit hashes, many texts at a time."""

    def __init__(self) -> None:
        self.rolling = RollingHash()

    def sets(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The shingle set of each text, in order."""
        group, size = [], 0
        for text in texts:
            group.append(text.encode("utf-8", "surrogatepass").lower())
            size += len(group[-1])
            if size >= CHUNK_BYTES:
                yield from self._sets(group)
                group, size = [], 0
        yield from self._sets(group)

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if not texts:
            return
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        self.rolling.read(data)
        gap = _SPACE[data]
        begin = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        words = self.rolling.of(begin, end)
        starts = np.cumsum([1] + [len(t) + 1 for t in texts])
        first = np.searchsorted(begin, starts)
        count = max(len(words) - WORDS + 1, 0)
        shingles = np.zeros(count, np.uint64)
        for k in range(WORDS):
            shingles += words[k:k + count] * _PLACE[k]
        shingles = mix(shingles)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= WORDS:
                yield np.unique(shingles[a:b - WORDS + 1])
            elif b > a:     # fewer words: the whole sequence is one shingle
                yield mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + _PLACE[WORDS:] * np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _identity(shingles: np.ndarray) -> int:
    """A set's identity: 64 bits of its digest."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _counts(shingles: np.ndarray) -> bytes:
    """A set's count vector: how many shingles fall into each hash group (of which large sets have more).

    Counts take a byte each where they fit into it, and four bytes otherwise.
    """
    groups = FINE if len(shingles) >= LARGE else GROUPS
    width = np.uint64(65 - groups.bit_length())
    counts = np.bincount((shingles >> width).astype(np.int64), minlength=groups)
    return counts.astype("u1" if counts.max() < 256 else "<i4").tobytes()


def _vector(counts: bytes) -> np.ndarray:
    """A count vector from its bytes; their number tells groups and width apart."""
    return np.frombuffer(counts, "u1" if len(counts) in (GROUPS, FINE) else "<i4")


def _points(counts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count vectors over ``GROUPS`` groups, those of large sets over ``FINE`` groups, and each one's row there (or -1)."""
    vectors = [_vector(c) for c in counts]
    large = [v for v in vectors if len(v) == FINE]
    is_large = np.array([len(v) == FINE for v in vectors], bool)
    fine = np.array(large, np.int32 if any(v.itemsize > 1 for v in large) else np.uint8).reshape(len(large), FINE)
    coarse = np.zeros((len(vectors), GROUPS), np.int64)
    coarse[is_large] = fine.reshape(len(large), GROUPS, FINE // GROUPS).sum(2)
    coarse[~is_large] = np.array([v for v in vectors if len(v) != FINE], np.int64).reshape(-1, GROUPS)
    return coarse, fine, np.where(is_large, np.cumsum(is_large) - 1, -1)


def _fine_overlap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Summed minima of count vectors, row by row."""
    return np.minimum(x, y).sum(1, dtype=np.int64)


def shingle_sets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles``, identity ``node`` (missing for an empty set) and count vector of each document's set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            rows = [(len(s), _identity(s) if len(s) else None, _counts(s)) for s in hasher.sets(list(batch["text"]))]
            sizes, nodes, counts = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({"key": batch["key"], "n_shingles": sizes, "node": pd.array(nodes, "Int64"), "counts": counts})

    return _texts(docs, text, key).mapInPandas(
        run, f"key {docs.schema[key].dataType.simpleString()}, n_shingles long, node long, counts binary").withColumnRenamed("key", key)


def _texts(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))


def _frequent(texts: DataFrame) -> np.ndarray:
    """Per slot of shingles how frequent they are (0: rare), from counts over all documents.

    Each task counts all its shingles and reports the slots far above its average. Any values give a valid order.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, counts = Hasher(), np.zeros(SLOTS, np.int32)
        for batch in batches:
            for shingles in hasher.sets(list(batch["text"])):
                counts[(shingles >> np.uint64(42)).astype(np.int64)] += 1
        mean = counts.mean()
        slots = np.flatnonzero(counts > 1 + mean + 3 * mean ** 0.5)
        if len(slots):
            yield pd.DataFrame({"slot": slots, "n": counts[slots]})

    counted = texts.select("text").mapInPandas(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()       # at most SLOTS rows
    levels = np.zeros(SLOTS, np.uint8)
    levels[rows["slot"].to_numpy(np.int64)] = np.log2(rows["n"].to_numpy(float) + 1).astype(np.uint8)
    return levels


def _prefix_rows(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """(shingle, node, size) for the prefix of every set, once per task and set."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, level, seen = Hasher(), shared.value, set()
        for batch in batches:
            parts, nodes, sizes = [], [], []
            for s in hasher.sets(list(batch["text"])):
                if not len(s) or (node := _identity(s)) in seen:
                    continue
                seen.add(node)
                length = len(s) - -(-4 * len(s) // 5) + 1
                order = np.lexsort((s, level[(s >> np.uint64(42)).astype(np.int64)]))
                parts.append(s[order[:length]])
                nodes.append(node)
                sizes.append(len(s))
            if parts:
                repeat = [len(p) for p in parts]
                yield pd.DataFrame({"shingle": np.concatenate(parts).view(np.int64), "node": np.repeat(nodes, repeat),
                                    "size": np.repeat(np.array(sizes, np.int32), repeat)})

    return texts.select("text").mapInPandas(run, "shingle long, node long, size int")


def _meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the shingles that several sets of similar size share: these sets' least node as ``pivot``, and a ``partner``.

    Sets are taken in order of size. Where the next one is more than a quarter larger, no link can cross. A set's partner is an
    earlier one by hash: the same wherever the same sets meet, and ever another one in a family of slightly different copies.
    """
    batches = list(batches)
    if not batches:
        return
    rows = pd.concat(batches, ignore_index=True)
    shingle, node, size = (rows[c].to_numpy() for c in ("shingle", "node", "size"))
    order = np.lexsort((node, size, shingle))
    shingle, node, size = shingle[order], node[order], size[order].astype(np.int64)
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
    shingle, node, size = shingle[new], node[new], size[new]
    begins = np.ones(len(shingle), bool)
    begins[1:] = (shingle[1:] != shingle[:-1]) | (5 * size[:-1] < 4 * size[1:])
    first = np.flatnonzero(begins)
    count = np.diff(np.r_[first, len(shingle)])
    keep = np.repeat(count > 1, count)
    shingle, node, run = shingle[keep], node[keep], np.repeat(np.arange(len(count)), count)[keep]
    order = np.lexsort((node, run))
    shingle, node, run = shingle[order], node[order], run[order]
    start = np.searchsorted(run, run)
    place = np.arange(len(run)) - start
    earlier = (mix(node.view(np.uint64)) >> np.uint64(1)).astype(np.int64) % np.maximum(place, 1)
    yield pd.DataFrame({"shingle": shingle, "node": node, "pivot": node[start], "partner": node[start + earlier]})


def _bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose count vectors allow a similarity of 0.8."""
    for batch in batches:
        (x, fine_x, at_x), (y, fine_y, at_y) = _points(batch["left"]), _points(batch["right"])
        needed = 4 * (x.sum(1) + y.sum(1))
        fits = 9 * np.minimum(x, y).sum(1) >= needed
        both = np.flatnonzero(fits & (at_x >= 0) & (at_y >= 0))
        fits[both] = 9 * _fine_overlap(fine_x[at_x[both]], fine_y[at_y[both]]) >= needed[both]
        yield batch.loc[fits, ["a", "b"]]


def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with a column of each of their nodes as ``left`` and ``right``."""
    left = nodes.select(F.col("node").alias("a"), F.col(column).alias("left"))
    right = nodes.select(F.col("node").alias("b"), F.col(column).alias("right"))
    return pairs.join(right, "b").join(left, "a")


def _sets_of(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``node`` and whole set of the nodes in ``pairs`` (and of few others), computed again from the texts."""
    slot = F.explode(F.array(*[F.pmod(c, F.lit(WANTED_SLOTS)).cast("int") for c in ("a", "b")]))
    wanted = np.zeros(WANTED_SLOTS, bool)
    wanted[pairs.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True   # one row per slot
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, need, seen = Hasher(), np.unpackbits(shared.value).astype(bool), set()
        for batch in batches:
            rows = []
            for s in hasher.sets(list(batch["text"])):
                if len(s) and need[(node := _identity(s)) % WANTED_SLOTS] and node not in seen:
                    seen.add(node)
                    rows.append((node, s.tobytes()))
            if rows:
                yield pd.DataFrame(rows, columns=["node", "shingles"])

    found = texts.select("text").mapInPandas(run, "node long, shingles binary")
    return stored(found.dropDuplicates(["node"]), "shingle-sets")


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose sets have a similarity of 0.8 or more."""
    for batch in batches:
        linked = []
        for left, right in zip(batch["left"], batch["right"]):
            x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= 80 * (len(x) + len(y) - both))
        yield batch.loc[linked, ["a", "b"]]


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The given pairs (a, b) that are linked: first by their count vectors, then by their whole sets."""
    likely = stored(_with_both(pairs, nodes, "counts").mapInPandas(_bounded, "a long, b long"), "near-pairs")
    if likely.isEmpty():
        return likely
    sets = _sets_of(texts, likely)
    return stored(_with_both(likely, sets, "shingles").mapInPandas(_compare, "a long, b long"), "near-links")


class CountTree:
    """An R-tree over count vectors, packed by halving along the widest coordinate."""

    def __init__(self, points: np.ndarray, members: np.ndarray) -> None:
        self.members = members
        own = points[members]
        self.top, self.least = own.max(0), int(own.sum(1).min())
        self.parts: list[CountTree] = []
        if len(members) > LEAF:
            order = members[np.argsort(own[:, int(np.argmax(np.ptp(own, 0)))], kind="stable")]
            self.parts = [CountTree(points, half) for half in np.array_split(order, 2)]

    def may_link(self, other: CountTree) -> bool:
        """Whether the summed minima of the boxes' upper corners allow any pair to be similar enough."""
        return 9 * int(np.minimum(self.top, other.top).sum()) >= 4 * (self.least + other.least)


def close_pairs(points: np.ndarray, family: np.ndarray, fine: np.ndarray | None = None,
                at: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Pairs of different families whose count vectors allow a similarity of 0.8.

    Points that have a row ``at`` (not -1) among the vectors over ``FINE`` groups are held to these as well.
    """
    at = np.full(len(points), -1) if at is None else at
    size = points.sum(1)
    root = CountTree(points, np.arange(len(points)))
    stack = [(root, root)]
    while stack:
        one, two = stack.pop()
        if not one.may_link(two):
            continue
        if one is two and one.parts:
            a, b = one.parts
            stack += [(a, a), (b, b), (a, b)]
        elif one.parts and len(one.members) >= len(two.members):
            stack += [(part, two) for part in one.parts]
        elif two.parts:
            stack += [(one, part) for part in two.parts]
        else:
            x, y = one.members, two.members
            shared = np.minimum(points[x][:, None], points[y][None]).sum(2)
            fits = (9 * shared >= 4 * (size[x][:, None] + size[y][None])) & (family[x][:, None] != family[y][None])
            if one is two:
                fits = np.triu(fits, 1)
            i, j = np.nonzero(fits)
            i, j = x[i], y[j]
            keep = (at[i] < 0) | (at[j] < 0)
            if not keep.all():
                both = np.flatnonzero(~keep)
                keep[both] = 9 * _fine_overlap(fine[at[i[both]]], fine[at[j[both]]]) >= 4 * (size[i[both]] + size[j[both]])
            yield from zip(i[keep].tolist(), j[keep].tolist())


def _tree_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs that the trees of a partition's shingles allow; few of them more than once."""
    batches = list(batches)
    if not batches:
        return
    rows = pd.concat(batches, ignore_index=True)
    found: set[tuple[int, int]] = set()
    for _, meeting in rows.groupby(["shingle", "pivot"], sort=False):
        points, fine, at = _points(meeting["counts"])
        nodes = meeting["node"].to_numpy()
        for i, j in close_pairs(points, meeting["family"].to_numpy(), fine, at):
            found.add((int(min(nodes[i], nodes[j])), int(max(nodes[i], nodes[j]))))
            if len(found) >= PAIRS:
                yield pd.DataFrame(sorted(found), columns=["a", "b"])
                found.clear()
    if found:
        yield pd.DataFrame(sorted(found), columns=["a", "b"])


def _boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Upper corner and least size of each block's points in a batch, or of its boxes so far."""
    for batch in batches:
        rows = []
        for (meeting, block), own in batch.groupby(["meeting", "block"], sort=False):
            points = _points(own["counts"])[0]
            least = own["least"].min() if "least" in own else points.sum(1).min()
            rows.append((meeting, block, own["owner"].iloc[0], points.max(0).astype("<i4").tobytes(), least))
        yield pd.DataFrame(rows, columns=["meeting", "block", "owner", "counts", "least"]).astype({"owner": "Int64"})


def _boxes_may_link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of blocks whose boxes allow a similarity of 0.8 between them."""
    for batch in batches:
        both = np.minimum(_points(batch["left_top"])[0], _points(batch["right_top"])[0]).sum(1)
        yield batch.loc[9 * both >= 4 * (batch["left_least"] + batch["right_least"]).to_numpy(), ["left", "right"]]


def _in_blocks(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sets of large meetings as many small ones, in which all pairs of different families that may be linked still meet.

    A family with more than ``BLOCK`` sets in a meeting has blocks of its own, which need no comparison with each other.
    """
    meeting = ["shingle", "pivot"]
    sizes = stored(placed.groupBy(*meeting, "family").agg(F.count(F.lit(1)).alias("n")), "meeting-families")
    # Both have at most one row per BLOCK sets.
    own = F.broadcast(sizes.where(F.col("n") > BLOCK))
    rest = F.broadcast(sizes.where(F.col("n") <= BLOCK).groupBy(*meeting).agg(F.sum("n").alias("rest")))
    part = F.when(F.col("n").isNotNull(), F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK))).otherwise(
        F.pmod(F.xxhash64("family"), F.ceil(F.col("rest") / BLOCK)))
    points = stored(placed.join(own, [*meeting, "family"], "left").join(rest, meeting, "left").join(nodes, "node")
                    .withColumn("owner", F.when(F.col("n").isNotNull(), F.col("family")))
                    .select(F.xxhash64(*meeting).alias("meeting"), F.xxhash64(*meeting, F.coalesce("owner", F.lit(0)), part).alias("block"),
                            "owner", "node", "family", "counts"), "meeting-blocks")
    schema = "meeting long, block long, owner long, counts binary, least long"
    partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boxes = (points.select("meeting", "block", "owner", "counts").mapInPandas(_boxes, schema).repartition(partitions, "block")
             .mapInPandas(lambda batches: _boxes([pd.concat(found)] if (found := list(batches)) else []), schema))
    boxes = stored(boxes, "meeting-boxes")
    left, right = (boxes.select("meeting", F.col("block").alias(side), F.col("owner").alias(f"{side}_owner"),
                                F.col("counts").alias(f"{side}_top"), F.col("least").alias(f"{side}_least")) for side in ("left", "right"))
    one_family = F.coalesce(F.col("left_owner") == F.col("right_owner"), F.lit(False))
    pairs = stored(left.join(right, "meeting").where((F.col("left") <= F.col("right")) & ~one_family)
                   .select("left", "right", "left_top", "right_top", "left_least", "right_least")
                   .mapInPandas(_boxes_may_link, "left long, right long"), "meeting-pairs")
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    return sides.join(points, "block").select(F.col("left").alias("shingle"), F.col("right").alias("pivot"), "node", "family", "counts")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row: the smallest key that links lead to.

    Missing, empty and blank texts have no shingle and are linked with nothing, so they keep their own key. Repeated rows
    and equal texts are linked. A missing key never names a component unless all keys of it are missing. Only ``key`` of
    the input columns is returned.
    """
    texts = _texts(docs, text, key)
    members = stored(shingle_sets(docs, text, key).withColumnRenamed(key, "key"), "shingle-members")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = stored(members.where("node is not null").dropDuplicates(["node"]).select("node", "counts"), "shingle-nodes")
    prefixes = _prefix_rows(texts, _frequent(texts)).repartition(partitions, "shingle")
    met = stored(prefixes.mapInPandas(_meetings, "shingle long, node long, pivot long, partner long"), "shingle-meetings")
    # Each set is paired with the few that it meets most often, so there are never many more pairs than sets.
    often = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "partner"))
    stars = (met.where("node <> partner").groupBy("node", "partner").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("place", often).where(F.col("place") <= PARTNERS)
             .select(F.col("partner").alias("a"), F.col("node").alias("b")))
    links = _linked(stars, nodes, texts)
    families = stored(connected_components(links), "near-families")

    placed = (met.join(families, "node", "left")
              .select("shingle", "pivot", "node", F.coalesce("component", "node").alias("family")))
    mixed = stored(placed.groupBy("shingle", "pivot")
                   .agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count(F.lit(1)).alias("sets"))
                   .where("low < high").select("shingle", "pivot", "sets"), "near-meetings")
    small, large = mixed.where(F.col("sets") <= BLOCK), mixed.where(F.col("sets") > BLOCK)
    points = (placed.join(small, ["shingle", "pivot"], "left_semi").join(nodes, "node")
              .select("shingle", "pivot", "node", "family", "counts"))
    if not large.isEmpty():
        points = points.unionByName(_in_blocks(placed.join(F.broadcast(large), ["shingle", "pivot"], "left_semi"), nodes))
    across = points.repartition(partitions, "shingle", "pivot").mapInPandas(_tree_pairs, "a long, b long").distinct()
    whole = connected_components(links.unionByName(_linked(across, nodes, texts)))

    # Equal sets are one node; its component's smallest key comes from one row per node.
    smallest = members.where("node is not null").groupBy("node").agg(F.min("key").alias("least"))
    placed = smallest.join(whole, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    component = stored(placed.join(named, "component").select("node", "component_id"), "near-components")
    return (members.join(component, "node", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")))


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each component: that with the smallest key, and one row of it.

    Documents without words are all kept, as are rows without a key.
    """
    dropped = stored(near_duplicates(docs, text, key).where(F.col(key) != F.col("component_id")).select(key).distinct(),
                     "near-dropped")
    repeated = stored(docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "near-repeated")
    kept = docs.join(dropped, key, "left_anti")
    return (kept.join(repeated, key, "left_anti")
            .unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key, text])))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of shingles and component of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
