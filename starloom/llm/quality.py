"""Quality rules: does a text read like trusted text or like the raw corpus?

Words and word pairs are hashed into buckets.  Two multinomials over the buckets
are counted, one from trusted documents and one from the whole corpus; a text's
score is its mean log-likelihood ratio between them, and every document with a
score below a fixed threshold goes.  Plain rules on length and repetition come
first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import (Spans, annotate, document_of, grams, per_document, read_table, spaced_words,
                                 text_slices, within, word_spans)

BUCKET_BITS = 16
TRUSTED_DOCUMENTS = 20_000      # trusted documents that the target multinomial is fitted on, at most
SHRINK = 4.0                    # occurrences as in the raw corpus that each bucket starts with
THRESHOLD = -0.1
REPEAT_WINDOW = 5

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document index of each word and word pair."""
    starts, ends, docs = word_spans(data, offsets, spaced_words())
    words = Spans(data).hash(starts, ends)
    pairs, at = grams(words, docs, 2)
    slots = np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return slots.astype(np.int64), np.concatenate([docs, docs[at]])


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """For each bucket the log of its share in trusted text over its share in all text.

    ``trusted`` holds the keys of trusted documents; at most TRUSTED_DOCUMENTS
    of them, chosen by a hash of the key, are used.  Without any, all are 0.
    """
    chosen = (trusted.select(F.col(key).cast("string").alias("key")).dropna()
              .orderBy(F.xxhash64("key"), "key").limit(TRUSTED_DOCUMENTS).collect())
    keys = docs.sparkSession.sparkContext.broadcast({row.key for row in chosen})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            good = np.array([k in keys.value for k in batch.column(0).to_pylist()], bool)
            for first, last, data, offsets in text_slices(batch.column(1)):
                slots, owner = _buckets(data, offsets)
                totals[0] += np.bincount(slots, minlength=1 << BUCKET_BITS)
                totals[1] += np.bincount(slots[good[first:last][owner]], minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         ["slot", "raw", "target"])

    rows = (docs.select(F.col(key).cast("string"), F.col(text).cast("string"))
            .mapInArrow(count, "slot long, raw long, target long")
            .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    raw[rows["slot"].to_numpy(int)], target[rows["slot"].to_numpy(int)] = rows["raw"], rows["target"]
    if not target.sum():
        return np.zeros(1 << BUCKET_BITS, np.float32)
    share = np.maximum(raw, 0.5) / np.maximum(raw, 0.5).sum()
    weight = SHRINK * (1 << BUCKET_BITS)
    return np.log((target + weight * share) / (target.sum() + weight) / share).astype(np.float32)


def assess_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                   carry: list[str] | None = None, name: str = "quality",
                   threshold: float = THRESHOLD) -> DataFrame:
    """Add a struct ``name`` with the counts behind the rules, the score and the verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score and kept.  NULL and empty texts have no words, fail the
    base rules and are not kept.  Equal rows get equal results; ``docs`` may be
    empty, lack keys or have further columns.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted, key, text))

    def work(texts: pa.Array) -> list:
        parts = []
        for first, last, data, offsets in text_slices(texts):
            n = last - first
            starts, ends, owner = word_spans(data, offsets, spaced_words())
            spans = Spans(data)
            words = spans.hash(starts, ends)
            inside = spaced_words()[data]

            breaks = np.flatnonzero(data == 10)
            heads = np.union1d(offsets[:-1], breaks + 1)
            heads = heads[heads < len(data)]
            tails = np.append(heads[1:], len(data))[:len(heads)]
            tails = tails - (data[tails - 1] == 10)          # a line ends before its break
            filled = np.concatenate([[0], np.cumsum(inside)])
            full = filled[tails] > filled[heads]
            lines, line_owner = spans.hash(heads[full], tails[full]), document_of(heads[full], offsets)
            _, kept_lines = np.unique(within(lines, line_owner), return_index=True)
            n_dup = np.bincount(line_owner, minlength=n) - np.bincount(line_owner[kept_lines], minlength=n)

            runs, at = grams(words, owner, REPEAT_WINDOW)
            _, inverse, times = np.unique(within(runs, owner[at]), return_inverse=True, return_counts=True)
            again = at[times[inverse] > 1]
            cover = np.bincount(again, minlength=len(words) + 1) \
                - np.bincount(again + REPEAT_WINDOW, minlength=len(words) + 1)[:len(words) + 1]
            n_repeat = np.bincount(owner[np.cumsum(cover)[:len(words)] > 0], minlength=n)

            pairs, pair_at = grams(words, owner, 2)
            slots = (np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            owners = np.concatenate([owner, owner[pair_at]])
            sums = np.bincount(owners, ratios.value[slots], minlength=n)
            score = sums / np.maximum(np.bincount(owners, minlength=n), 1)
            parts.append([np.bincount(owner, minlength=n), per_document(inside & (data & 0xC0 != 0x80), offsets),
                          per_document(_SYMBOLS[data], offsets), n_dup, n_repeat, score])
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, int)] * 5 + [np.zeros(0)]
        failed = (columns[0] < 10) | (100 * columns[4] > 20 * columns[0])
        return [pa.array(x, pa.int64()) for x in columns[:5]] + [
            pa.array(failed), pa.array(columns[5], pa.float64()), pa.array(~failed & (columns[5] >= threshold))]

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = T.StructType([*[T.StructField(c, T.LongType()) for c in counts],
                           T.StructField("base_failed", T.BooleanType()),
                           T.StructField("score", T.DoubleType()), T.StructField("kept", T.BooleanType())])
    return annotate(docs, text, carry, name, fields, work)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict for every document; documents labelled as good are trusted."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    scored = assess_quality(read_table(spark, folder, "documents"), trusted, carry=["doc_id"])
    return scored.select("doc_id", "quality.*")
