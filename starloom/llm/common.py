"""Helpers shared by the corpus operators.

Texts reach Python in Arrow batches.  They are worked on in slices of about a
megabyte, many documents at a time, with numpy over the raw UTF-8 bytes, so the
memory of a task does not depend on the size of its batch.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import materialize, scratch_dir

SLICE_BYTES = 1 << 20
PART_BYTES = 1 << 22         # of a batch that is worked on and given back at once

BROADCAST_ROWS = 1_000_000   # keys sent to every task (16 MB) instead of shuffling all texts, at most

_BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def broadcast_small(keys: DataFrame) -> DataFrame:
    """``keys``, stored, and marked for broadcast if there are few enough of them."""
    keys = materialize(keys)
    return F.broadcast(keys) if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys


class Scratch:
    """Large intermediate tables of one run, stored compressed and removed when it is over."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, scratch_dir(spark, purpose)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        path = posixpath.join(self.folder, name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def remove(self, name: str = "") -> None:
        """Remove the table ``name``, or all that is left."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.folder, name) if name else self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def batch_parts(batch: pa.RecordBatch, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of at most ``limit`` bytes, or of a single row."""
    if batch.num_rows < 2 or batch.nbytes <= limit:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from batch_parts(batch.slice(0, half), limit)
        yield from batch_parts(batch.slice(half), limit)


def annotate(docs: DataFrame, text: str, carry: list[str] | None, name: str, fields: T.StructType,
             work: Callable[[pa.Array], list], kind: str | None = "string") -> DataFrame:
    """The columns ``carry`` of ``docs`` (all if None) and a struct column ``name``.

    ``work`` gets some rows' texts, cast to ``kind`` unless that is None, and
    returns one array for each field of the struct.  Columns are carried inside a struct, so no name can clash with the
    helper's own; a carried column called ``name`` gives way to the result.
    """
    columns = [c for c in (docs.columns if carry is None else carry) if c != name]
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    value = F.col(f"`{text}`") if kind is None else F.col(f"`{text}`").cast(kind)
    packed = docs.select(row) if text in columns else docs.select(row, value.alias("text"))
    schema = T.StructType([packed.schema["row"], T.StructField("found", fields)])
    within = None if text not in columns else columns.index(text)
    names = fields.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in batch_parts(whole)):
            texts = batch.column(1) if within is None else batch.column(0).field(within)
            arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(texts)]
            found = pa.StructArray.from_arrays(arrays, names)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["row", "found"])

    return packed.mapInArrow(run, schema).select("row.*", F.col("found").alias(name))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES,
                rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, bytes, document offsets); NULL counts as empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    count = len(column)
    if not count:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + count + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, count)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


@cache
def byte_values(lower: bool) -> np.ndarray:
    """A 64-bit value for each byte; with ``lower``, A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


class Spans:
    """64-bit hashes of any spans of a byte array, equal for equal content."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values(lower)[data] * powers[:len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64))


@cache
def spaced_words() -> np.ndarray:
    """Bytes that words are made of when only ASCII white space parts them."""
    table = np.ones(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray):
    """Start, end and document index of each word; words never cross documents."""
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, document_of(starts, offsets)


def document_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def grams(words: np.ndarray, docs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``n`` words within a document, and where each begins."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(words) - n + 1
    value = words[:count].copy()
    for i in range(1, n):
        value = mix(value * np.uint64(_BASE) + words[i:i + count])
    at = np.flatnonzero(docs[:count] == docs[n - 1:])
    return value[at], at


def per_document(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions of each document are set in ``mask``."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def within(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Keys made distinct between documents."""
    return mix(keys + docs.astype(np.uint64) * np.uint64(_BASE))
