"""Remove every byte that lies in a long string which also starts earlier.

The strings that start at all positions are sorted into buckets of equal content by
bucket-pointer refinement: positions begin in buckets of equal 25-byte strings, and a
bucket is refined by the buckets of the positions 25 and then 50 bytes further on,
which gives buckets of equal 100-byte strings.

Most positions are settled before they are compared between documents.  Of the 76
short buckets inside a 100-byte string, the smallest anchors it, wherever the string
occurs.  Neighbouring strings with one anchor form a stretch.  An anchor that no other
document has settles its stretch, and so does a stretch that occurs as a whole in an
earlier document.  The rest, near the edges of repeated passages, falls into blocks of
up to eight strings, which share a core of 93 bytes, and is settled in the same way.  Only
blocks with one core and different edges are taken apart into single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import Scratch, Spans, annotate, broadcast_small, document_of, mix, read_table, text_slices, within
from starloom.session import materialize

GRAM = 25                   # bytes of the first buckets
LENGTH = 4 * GRAM           # bytes of a string that counts as repeated
BLOCK = 8                   # strings in a block, at most
CORE = LENGTH - BLOCK + 1   # bytes that all strings of a block share
WHOLE_BLOCK = BLOCK         # stands for all strings of a block, where 0 to 7 stand for one
CACHED_BYTES = 1 << 18      # of text worked on at once; the arrays over them fit in a processor's cache
_PLACE_BITS = np.uint64(28)


def refine(buckets: np.ndarray, further: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Buckets of positions ``at`` that agree in their own bucket and in the one ``further`` on."""
    return mix(buckets[:-further][at] * np.uint64(31) + buckets[further:][at])


@dataclass
class Blocks:
    """Neighbouring strings of stretches, up to eight together.

    A string is known by how many bytes it begins before its block's core: its step.
    """

    heads: np.ndarray       # index of the first string of each block, among those asked for
    sizes: np.ndarray       # strings in each block
    steps: np.ndarray       # of every string
    cores: np.ndarray       # the bucket of the bytes that all strings of the block share
    names: np.ndarray       # equal for blocks of equal content; the lowest 4 bits are 0
    left: np.ndarray        # up to 7 bytes before the core, the nearest lowest; above them the largest and least step
    right: np.ndarray       # up to 7 bytes after the core, the nearest lowest


@dataclass
class Stretches:
    """All long strings of some documents, and the stretches they form."""

    starts: np.ndarray      # of each long string
    strings: np.ndarray     # its bucket
    docs: np.ndarray        # its document
    heads: np.ndarray       # index of the first string of each stretch
    sizes: np.ndarray       # strings in each stretch
    anchors: np.ndarray     # the bucket that anchors the stretch
    whole: np.ndarray       # equal for stretches of equal content
    places: np.ndarray      # position of the anchor of each long string
    halves: np.ndarray      # buckets of the strings of half the length at all positions

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Stretches:
        none = np.zeros(0, np.uint64)
        if len(data) < LENGTH:
            return cls(none.astype(int), none, none.astype(int), none.astype(int), none.astype(int), none, none,
                       none.astype(int), none)
        at = np.arange(len(data) - GRAM + 1)
        grams = Spans(data).hash(at, at + GRAM)
        halves = refine(grams, GRAM)
        strings = refine(halves, 2 * GRAM)
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
        for step in (1, 2, 4, 8, 16, 32, 12):                       # the smallest of 76
            least = np.minimum(least[:-step], least[step:])
        anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        lengths = np.diff(offsets)
        room = np.repeat(offsets[1:], lengths)[:len(strings)] - at[:len(strings)]
        starts = np.flatnonzero(room >= LENGTH)
        docs, anchor, strings = document_of(starts, offsets), anchor[starts], strings[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (docs[1:] != docs[:-1])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(starts)))
        shape = (anchor[heads] - starts[heads]) * 128 + sizes
        whole = mix(mix(strings[heads] * np.uint64(31) + strings[heads + sizes - 1]) + shape.astype(np.uint64))
        return cls(starts, strings, docs, heads, sizes, grams[anchor[heads]], whole, anchor, halves)

    def blocks(self, use: np.ndarray, data: np.ndarray) -> Blocks:
        """The blocks of the strings ``use``, which make up whole stretches."""
        places, starts = self.places[use], self.starts[use]
        steps = (places - starts) % BLOCK
        cores = starts + steps
        new = np.ones(len(use), bool)
        new[1:] = (cores[1:] != cores[:-1]) | (places[1:] != places[:-1]) | (self.docs[use[1:]] != self.docs[use[:-1]])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(use)))
        most, least, at = steps[heads], steps[heads + sizes - 1], cores[heads]
        left, right = np.zeros(len(heads), np.int64), np.zeros(len(heads), np.int64)
        for i in range(BLOCK - 1):
            before, after = np.flatnonzero(most > i), np.flatnonzero(least < BLOCK - 1 - i)
            left[before] |= data[at[before] - 1 - i].astype(np.int64) << 8 * i
            right[after] |= data[at[after] + CORE + i].astype(np.int64) << 8 * i
        left |= (most * 16 + least) << 56
        buckets = refine(self.halves, CORE - 2 * GRAM, at)
        names = mix(mix(buckets * np.uint64(31) + left.view(np.uint64)) * np.uint64(31) + right.view(np.uint64))
        return Blocks(heads, sizes, steps, buckets, names >> np.uint64(4) << np.uint64(4), left, right)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in text_slices(batch.column(1), CACHED_BYTES):
            found = Stretches.of(data, offsets)
            rows = pa.array(first + found.docs[found.heads])
            yield pa.RecordBatch.from_arrays([pa.array(found.anchors.view(np.int64)), pa.array(found.whole.view(np.int64)),
                                              batch.column(0).take(rows)], ["anchor", "whole", "id"])


def _listed(lists: pa.Array, first: int, last: int) -> np.ndarray:
    """The values of some rows' lists, made distinct between rows."""
    part = lists.slice(first, last - first)
    sizes = np.array([len(x) if x.is_valid else 0 for x in part], np.int64)
    values = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return within(values, np.repeat(np.arange(last - first), sizes))


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of the stretches listed as open, each once for a document."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1), CACHED_BYTES):
            wanted = _listed(batch.column(2), first, last)
            if not len(wanted):
                continue
            found = Stretches.of(data, offsets)
            use = np.flatnonzero(np.repeat(np.isin(within(found.whole, found.docs[found.heads]), wanted), found.sizes))
            blocks = found.blocks(use, data)
            owner = found.docs[use[blocks.heads]]
            once = np.unique(within(blocks.names, owner), return_index=True)[1]
            columns = [pa.array(x[once].view(np.int64)) for x in (blocks.cores, blocks.names, blocks.left, blocks.right)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(0).take(pa.array(first + owner[once]))],
                                             ["core", "block", "left", "right", "id"])


def _repeated_in_blocks(blocks: DataFrame) -> DataFrame:
    """Rows (id, name) of blocks and single strings that an earlier document has.

    A name is a block's, with WHOLE_BLOCK or the step of a string in its lowest bits.
    """
    earliest = blocks.groupBy("block").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                           *[F.min(c).alias(c) for c in ("core", "left", "right")])
    earliest = materialize(earliest)
    again = blocks.select("block", "id").join(earliest.where("first < last").select("block", "first"), "block") \
        .where("id > first").select("id", (F.col("block") + WHOLE_BLOCK).alias("name"))

    varied = earliest.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    near = lambda side, count: F.expr(f"{side} & (shiftleft(1L, 8 * ({count})) - 1)")
    strings = (earliest.join(varied, "core")
               .withColumn("step", F.explode(F.expr("sequence(int(shiftright(left, 56) & 15), int(shiftright(left, 60)))")))
               .select("first", (F.col("block") + F.col("step")).alias("name"),
                       F.xxhash64("core", "step", near("left", "step"), near("right", f"{BLOCK - 1} - step")).alias("string")))
    least = strings.groupBy("string").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    return again.unionByName(strings.join(least, "string").where("first > least").select(F.col("first").alias("id"), "name"))


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: list[str] | None = None,
                            name: str = "deduplicated") -> DataFrame:
    """Add a struct ``name``: the remaining bytes, n_bytes, n_removed and n_spans (removed runs).

    A byte goes if a string of LENGTH bytes that covers it also starts earlier: in
    a document with a smaller ``key``, or before in the same one.  All strings are
    judged on the given texts, not on what is left of them.  Rows that share a key
    are compared with other keys, not with each other; rows without a key only
    with themselves.  NULL and empty texts have no bytes.  ``docs`` may be empty
    or have further columns.
    """
    keyed = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = T.StructField("id", keyed.schema["id"].dataType)
    long = T.LongType()
    rows = keyed.where("id is not null").mapInArrow(
        _stretch_rows, T.StructType([T.StructField("anchor", long), T.StructField("whole", long), kind]))
    common = rows.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    scratch = Scratch(docs.sparkSession, "repeated-strings")
    shared = scratch.store("stretches", rows.join(common.select("anchor"), "anchor"))

    earliest = shared.groupBy("whole").agg(F.min("id").alias("first"), F.min("anchor").alias("anchor"))
    varied = earliest.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", F.lit(True).alias("open"))
    judged = earliest.join(varied, "anchor", "left").select("whole", "first", "open")
    lists = materialize(
        shared.select("whole", "id").join(judged, "whole").where("id > first or open").groupBy(F.col("id").alias("of"))
        .agg(F.collect_set(F.when(F.col("id") > F.col("first"), F.col("whole"))).alias("gone"),
             F.collect_set(F.when(F.col("id") == F.col("first"), F.col("whole"))).alias("open")))

    scratch.remove("stretches")

    columns = [c for c in (docs.columns if carry is None else carry) if c != name]
    undecided = lists.where("size(open) > 0").select("of", "open")
    texts = keyed.join(broadcast_small(undecided.select(F.col("of").alias("id"))), "id", "left_semi")
    blocks = scratch.store("blocks", texts.join(undecided, F.col("id") == F.col("of")).select("id", "text", "open").mapInArrow(
        _block_rows, T.StructType([*[T.StructField(c, long) for c in ("core", "block", "left", "right")], kind])))
    late = _repeated_in_blocks(blocks).groupBy("id").agg(F.collect_set("name").alias("late"))
    known = materialize(lists.select("of", "gone").join(late, F.col("of") == F.col("id"), "left").select("of", "gone", "late"))
    scratch.remove()
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{key}`").alias("id"),
                        F.col(f"`{text}`").cast("string").alias("text"))
    judged = texts.join(known, F.col("id") == F.col("of"), "left").select("row", F.struct("text", "gone", "late").alias("work"))

    def cut(work: pa.Array) -> list:
        left, counts = [], []
        for begin, end, data, offsets in text_slices(work.field(0), CACHED_BYTES):
            found = Stretches.of(data, offsets)
            owner = found.docs[found.heads]
            gone = np.repeat(np.isin(within(found.whole, owner), _listed(work.field(1), begin, end)), found.sizes)
            late = _listed(work.field(2), begin, end)
            if len(late):
                rest = np.flatnonzero(~gone)
                blocks = found.blocks(rest, data)
                names, docs = np.repeat(blocks.names, blocks.sizes), found.docs[rest]
                gone[rest] = (np.isin(within(names + np.uint64(WHOLE_BLOCK), docs), late)
                              | np.isin(within(names + blocks.steps.astype(np.uint64), docs), late))
            keys = within(found.strings, found.docs)
            anchors, times = np.unique(within(found.anchors, owner), return_counts=True)
            again = np.isin(within(found.anchors, owner), anchors[times > 1])       # repeated within a document
            inner = np.flatnonzero(np.repeat(again, found.sizes))
            later = np.ones(len(inner), bool)
            later[np.unique(keys[inner], return_index=True)[1]] = False
            gone[inner[later]] = True

            edges = np.zeros(len(data) + 1, np.int32)
            edges[found.starts[gone]] += 1
            edges[found.starts[gone] + LENGTH] -= 1
            removed = np.cumsum(edges[:-1]) > 0
            opening = removed.copy()
            opening[1:] &= ~removed[:-1]
            opening[offsets[:-1][np.diff(offsets) > 0]] = removed[offsets[:-1][np.diff(offsets) > 0]]
            stays = np.concatenate([[0], np.cumsum(~removed)])[offsets]
            rest = data[~removed].tobytes()
            left += [rest[a:b] for a, b in zip(stays[:-1], stays[1:])]
            n_bytes = np.diff(offsets)
            counts.append([n_bytes, n_bytes - np.diff(stays),
                           np.bincount(document_of(np.flatnonzero(opening), offsets), minlength=end - begin)])
        numbers = [np.concatenate(x) for x in zip(*counts)] if counts else [np.zeros(0, int)] * 3
        return [pa.array(left, pa.binary()), *[pa.array(x, pa.int64()) for x in numbers]]

    fields = T.StructType([T.StructField("remaining", T.BinaryType()), T.StructField("n_bytes", long),
                           T.StructField("n_removed", long), T.StructField("n_spans", long)])
    return annotate(judged, "work", ["row"], "found", fields, cut, None).select("row.*", F.col("found").alias(name))


def document_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how much of it repeats earlier text, and a digest of the rest."""
    found = remove_repeated_strings(read_table(spark, folder, "documents"), carry=["doc_id"])
    return found.select("doc_id", "deduplicated.n_bytes", "deduplicated.n_removed", "deduplicated.n_spans",
                        F.sha2("deduplicated.remaining", 256).alias("kept_sha256"))
