"""Product quantisation of vectors in whole numbers, so that every run and machine finds the same codes.

Components become integers, vectors are cut into equal parts, and each part position learns its own codebook by repeated
assignment and averaging. Distances come from matrix products in double precision. To keep these exact, integers are
broken into limbs so short that no product sum reaches 2^53; the products are put together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.shared import read_table, stored

SCALE = 4096                # steps per unit of a component
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LARGEST = 1 << 45           # integers beyond this are held at it, so that sums over a batch fit into 64 bits
LONG_MAX = (1 << 63) - 1
SAFE_DISTANCE = 2.0 ** 62   # distances from here on are checked against the range of a 64-bit integer


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of ``bits`` bits as doubles, lowest first, with values = sum of limb * 2^(bits * place). The last keeps the sign."""
    found = []
    while values.size and (values.max() >= 1 << bits or values.min() < -(1 << bits)):
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of whole numbers, exact modulo 2^64."""
    bits = (53 - max(a.shape[1] - 1, 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each entry; those that exceed a 64-bit integer count as the largest one."""
    exact = (part * part).sum(1)[:, None] - 2 * products(part, entries) + (entries * entries).sum(1)
    reach = float(max(np.abs(part).max(initial=0), np.abs(entries).max(initial=0)))
    if 4 * reach * reach * part.shape[1] >= SAFE_DISTANCE:
        rough = ((part[:, None, :].astype(np.float64) - entries) ** 2).sum(2)
        exact[(rough >= 2.0 ** 63) | ((rough >= SAFE_DISTANCE) & (exact < 0))] = LONG_MAX
    return exact


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part of every vector (ties to the lower index)."""
    codes = np.empty((len(vectors), len(codebooks)), np.int64)
    errors = np.empty_like(codes)
    for place, (part, entries) in enumerate(zip(np.split(vectors, len(codebooks), axis=1), codebooks)):
        found = distances(part, entries)
        codes[:, place] = found.argmin(1)
        errors[:, place] = found.min(1)
    return codes, errors


def whole_vectors(column: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and integer components of the usable vectors of a batch.

    Missing and empty vectors and those with a missing, infinite or undefined component are left out.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes)
    widths = set(sizes[rows].tolist())
    if len(widths) > 1 or any(width % parts for width in widths):
        raise ValueError(f"vectors must have one length that {parts} divides, not {sorted(widths)}")
    if not len(rows):
        return rows, np.empty((0, 0), np.int64)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(len(rows), -1)
    good = np.isfinite(values).all(1)
    return rows[good], np.clip(np.floor(values[good] * SCALE), -LARGEST, LARGEST).astype(np.int64)


def first_codebooks(vectors: DataFrame, vector: str, key: str, parts: int, entries: int) -> np.ndarray | None:
    """The parts of the usable vectors with the smallest keys: parts x entries x width. None without such a vector."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column("vector"), parts)
            if len(rows):
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), pa.array(list(values))], ["key", "vector"])

    key_type = vectors.schema[key].dataType.simpleString()
    first = (vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
             .mapInArrow(usable, f"key {key_type}, vector array<long>").orderBy("key", "vector").limit(entries).collect())
    if not first:
        return None
    return np.stack(np.split(np.array([row["vector"] for row in first], np.int64), parts, axis=1))


def _averages(vectors: DataFrame, vector: str, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the rounded-down mean of its parts; unused entries stay.

    Every task adds up its own parts and sends one number per component of the codebooks.
    """
    parts, entries, width = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = whole_vectors(batch.column(0), parts)
            if not len(values):
                continue
            codes, _ = nearest(values, shared.value)
            sums = np.zeros((parts, entries, width + 1), np.int64)    # the last number counts the parts
            for place, part in enumerate(np.split(values, parts, axis=1)):
                np.add.at(sums[place, :, :width], codes[:, place], part)
                sums[place, :, width] = np.bincount(codes[:, place], minlength=entries)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["slot", "total"])

    totals = (vectors.select(vector).mapInArrow(add_up, "slot long, total long")
              .groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    shared.unpersist()
    sums = np.zeros(parts * entries * (width + 1), object)
    for row in totals:
        sums[row["slot"]] = int(row["total"])
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[:, :, width] > 0
    means = codebooks.copy()
    means[used] = (sums[used][:, :width] // sums[used][:, width:]).astype(np.int64)
    return means


def learn_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks of all part positions after ``rounds`` passes over all vectors; None when no vector is usable."""
    codebooks = first_codebooks(vectors, vector, key, parts, entries)
    for _ in range(rounds if codebooks is not None else 0):
        codebooks = _averages(vectors, vector, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: Broadcast, vector: str = "embedding", key: str = "vec_id",
           label: str = "label") -> DataFrame:
    """``key``, ``label``, ``code`` (two hexadecimal digits per part) and ``error`` of every usable vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column("vector"), len(codebooks.value))
            if not len(rows):
                continue
            codes, errors = nearest(values, codebooks.value)
            total = errors.sum(1)
            total[errors.sum(1, dtype=np.float64) >= 2.0 ** 63] = LONG_MAX
            texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([kept.column("key"), kept.column("label"), pa.array(texts), pa.array(total)],
                                             ["key", "label", "code", "error"])

    types = [vectors.schema[name].dataType.simpleString() for name in (key, label)]
    return (vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
            .mapInArrow(assign, f"key {types[0]}, label {types[1]}, code string, error long"))


def compress(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all usable vectors by codebooks learnt from them.

    Returns ``key``, ``code``, ``error`` (squared distance to what the code stands for), ``label_error`` (the errors of all
    vectors of that label; missing labels count as one) and ``codebooks_sha256``. Vectors that are missing, empty or hold a
    missing or non-finite component are left out; vectors of several lengths are an error. Repeated rows each count and
    have equal codes. With fewer than ``entries`` usable vectors the codebooks are shorter. Errors that exceed a long
    count as the largest long. At most 256 entries fit into a code.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds between 1 and 256 entries")
    codebooks = learn_codebooks(vectors, vector, key, parts, entries, rounds)
    text = "" if codebooks is None else ",".join(map(str, codebooks.ravel().tolist()))
    digest = hashlib.sha256(text.encode()).hexdigest()
    shared = vectors.sparkSession.sparkContext.broadcast(np.zeros((parts, 1, 1), np.int64) if codebooks is None else codebooks)
    coded = stored(encode(vectors, shared, vector, key, label), "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LONG_MAX)).cast("long")
    labels = coded.groupBy("label").agg(total.alias("label_error")).withColumnRenamed("label", "of_label")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left")
            .select(F.col("key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-part codes of all embeddings."""
    return compress(read_table(spark, source_dir, "embeddings"))
