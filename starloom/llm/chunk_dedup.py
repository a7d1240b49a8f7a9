"""Remove passages that other documents, or the same one, have had before.

Texts are cut into chunks where a rolling hash of the last 16 bytes is the largest
within 15 bytes on either side.  Cuts so depend on nearby content only, and text
inserted elsewhere does not shift them.  Chunks are compared by a 64-bit digest;
a run of chunks that all came earlier is removed if it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import Spans, annotate, document_of, mix, read_table, text_slices, within

REACH = 15                  # bytes on either side that a cut must outdo; chunks average twice that
MIN_RUN_BYTES = 100         # shorter runs of repeated chunks stay

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the chunks of all documents, in order."""
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8):                           # a window of 16 bytes
        if len(rolling) > step:
            rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    opening = (offsets[:-1, None] + np.arange(REACH)).ravel()
    rolling[opening[opening < np.repeat(offsets[1:], REACH)]] = 0    # windows that reach into another document
    most = np.concatenate([np.zeros(REACH, np.uint32), rolling, np.zeros(REACH, np.uint32)])
    for step in (1, 2, 4):
        most = np.maximum(most[:-step], most[step:])
    most = np.maximum(most[:-7], most[7:])              # the largest of 15
    before, after = most[:len(data)], most[REACH + 1:REACH + 1 + len(data)]
    cuts = np.flatnonzero((rolling > before) & (rolling >= after)) + 1
    padded = np.append(data, np.zeros(4, np.uint8))
    for _ in range(3):                                  # never inside a character
        cuts = cuts + (padded[cuts] & 0xC0 == 0x80)
    starts = np.union1d(offsets[:-1], cuts)
    starts = starts[starts < len(data)]
    return starts, np.append(starts[1:], len(data))[:len(starts)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in text_slices(batch.column(1)):
            starts, ends = chunks(data, offsets)
            rows = pa.array(first + document_of(starts, offsets))
            yield pa.RecordBatch.from_arrays(
                [pa.array(Spans(data).hash(starts, ends).view(np.int64)), batch.column(0).take(rows)], ["digest", "id"])


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             carry: list[str] | None = None, name: str = "deduplicated") -> DataFrame:
    """Add a struct ``name``: the remaining text, n_bytes, n_removed and n_spans (removed runs).

    The first appearance of a passage stays: that of the smallest ``key``, and the
    first within a text.  Rows that share a key are compared with other keys, not
    with each other; rows without a key come last.  NULL and empty texts give an
    empty text and zeros.  ``docs`` may be empty or have further columns.
    """
    keyed = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = keyed.schema["id"].dataType
    parts = keyed.mapInArrow(_digests, T.StructType([T.StructField("digest", T.LongType()), T.StructField("id", kind)]))
    shared = (parts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                          F.max(F.col("id").isNull()).alias("unkeyed"))
              .where("first < last or unkeyed").select("digest", "first"))
    seen = (parts.join(shared, "digest").where("id > first or id is null and first is not null")
            .groupBy(F.col("id").alias("seen_by")).agg(F.collect_set("digest").alias("seen")))
    columns = [c for c in (docs.columns if carry is None else carry) if c != name]
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    joined = docs.select(row, F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")) \
        .join(seen, F.col("id").eqNullSafe(F.col("seen_by")), "left").select("row", F.struct("text", "seen").alias("work"))

    def cut(pairs: pa.Array) -> list:
        texts, known = pairs.field(0), pairs.field(1)
        kept, counts = [], []
        for first, last, data, offsets in text_slices(texts):
            starts, ends = chunks(data, offsets)
            owner = document_of(starts, offsets)
            keys = within(Spans(data).hash(starts, ends), owner)
            repeated = np.ones(len(keys), bool)
            repeated[np.unique(keys, return_index=True)[1]] = False
            part = known.slice(first, last - first)
            earlier = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            sizes = np.array([len(x) if x.is_valid else 0 for x in part], np.int64)
            repeated |= np.isin(keys, within(earlier, np.repeat(np.arange(last - first), sizes)))

            new_run = np.append(True, (repeated[1:] != repeated[:-1]) | (owner[1:] != owner[:-1]))[:len(keys)]
            heads = np.flatnonzero(new_run)
            tails = np.append(heads[1:], len(keys)) - 1
            gone = repeated[heads] & (ends[tails] - starts[heads] >= MIN_RUN_BYTES) if len(heads) else heads > 0
            run_start, run_end = starts[heads[gone]], ends[tails[gone]]
            change = np.zeros(len(data) + 1, np.int8)
            change[run_start] += 1
            np.subtract.at(change, run_end, 1)
            stays = np.cumsum(change[:-1], dtype=np.int8) == 0
            left = np.concatenate([[0], np.cumsum(stays)])[offsets]
            remaining = data[stays].tobytes()
            kept += [remaining[a:b].decode("utf-8", "replace") for a, b in zip(left[:-1], left[1:])]
            n_bytes = np.diff(offsets)
            counts.append([n_bytes, n_bytes - np.diff(left),
                           np.bincount(document_of(run_start, offsets), minlength=last - first)])
        numbers = [np.concatenate(x) for x in zip(*counts)] if counts else [np.zeros(0, int)] * 3
        return [pa.array(kept, pa.string()), *[pa.array(x, pa.int64()) for x in numbers]]

    fields = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    return annotate(joined, "work", ["row"], "found", fields, cut, None) \
        .select("row.*", F.col("found").alias(name))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that came earlier, and how much that removed."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"), carry=["doc_id"])
    return found.select("doc_id", "deduplicated.*")
