"""Language-model scores from a hashed maximum-entropy model.

Every token belongs to a class: frequent ones have a class of their own, the others
share classes by their first and last byte.  The model gives the probability of the
next class from the words before it (the last one, the one before, the one before
that, and the last pair, each hashed to a row of weights), and the probability of a
token within its class from its count in the training texts.

The table of weights grows with the square root of the number of different contexts.
Texts are worked on in parts, each in a task that gets a copy of the table first.  Parts
hold several times as many bytes as the table, so the copies stay a fraction of the
text.  In training, a part takes gradient steps on its copy, and the copies are averaged
row by row, a few rounds long.  Counts of frequent tokens are sent to every task; rare
tokens are joined with theirs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import Spans, batch_parts, mix, read_table, spaced_words, text_slices, word_spans
from starloom.llm.language_id import held_out
from starloom.session import materialize

FREQUENT_TOKENS = 250_000   # tokens whose counts every task holds (4 MB), at most
OWN_CLASSES = 32
SHARED_CLASSES = 32
CLASSES = OWN_CLASSES + SHARED_CLASSES
LEAST_ROW_BITS = 13
COUNTED = 64                # one context in so many is counted to size the table
PART_BYTES = 32 << 20       # of text that a task works on, at least
TABLES_PER_PART = 4         # bytes of text in a part, in tables of weights, at least
CHUNK = 512                 # rows of weights that are sent together (64 KB)
CACHED_BYTES = 1 << 18      # of text worked on at once; the arrays over them fit in a processor's cache
ROUNDS = 2
STEP_TOKENS = 4096
RATE = 0.3
TOGETHER = 8                # uses of a row of weights in a step that are summed for all rows at once

_END = np.uint64(1)


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, shared class and document index of each token; every document ends with the end token."""
    starts, ends, docs = word_spans(data, offsets, spaced_words())
    n = len(offsets) - 1
    size = len(starts) + n
    tokens, classes = np.full(size, _END), np.zeros(size, np.int64)
    place = np.arange(len(starts)) + docs
    tokens[place] = Spans(data, lower=True).hash(starts, ends)
    low = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    classes[place] = (low[starts].astype(np.int64) * 7 + low[ends - 1].astype(np.int64) * 3) % SHARED_CLASSES
    owner = np.repeat(np.arange(n), np.bincount(docs, minlength=n) + 1)
    return tokens, classes + OWN_CLASSES, owner


def contexts(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes of the contexts (one column for each feature) that speak for each token's class."""
    back = []
    for distance in (1, 2, 3):
        earlier = np.zeros(len(tokens), np.uint64)
        same = owner[distance:] == owner[:-distance]
        earlier[distance:][same] = tokens[:-distance][same]
        back.append(earlier)
    features = [back[0], back[1] + np.uint64(2), back[2] + np.uint64(3), back[0] * np.uint64(31) + back[1] + np.uint64(4)]
    return np.stack([mix(f) for f in features], axis=1)


def context_rows(tokens: np.ndarray, owner: np.ndarray, bits: int) -> np.ndarray:
    """The rows of weights of these contexts, in a table of 2 ** ``bits`` rows."""
    rows = (contexts(tokens, owner) >> np.uint64(64 - bits)).astype(np.int64)
    return np.minimum(rows, (1 << bits) - 2, out=rows)      # the last row holds for all tokens


def row_bits(texts: DataFrame) -> int:
    """Bits of a row number: 4 to 8 times the square root of the different contexts of a column ``text``."""
    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), CACHED_BYTES):
                tokens, _, owner = token_stream(data, offsets)
                found = contexts(tokens, owner).ravel()
                found = np.unique(found[found % np.uint64(COUNTED) == 0])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["context"])

    different = COUNTED * texts.select("text").mapInArrow(some, "context long").distinct().count()
    return max(LEAST_ROW_BITS, math.ceil(2 + math.log2(max(different, 1)) / 2))


def count_tokens(texts: DataFrame) -> DataFrame:
    """Occurrences n and shared class of every token of a column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [token_stream(data, offsets)[:2] for _, _, data, offsets in text_slices(batch.column(0), CACHED_BYTES)]
            if parts:
                tokens, classes = map(np.concatenate, zip(*parts))
                tokens, first, times = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(classes[first]), pa.array(times)],
                                                 ["token", "class", "n"])

    return texts.select(F.col("text").cast("string")).mapInArrow(count, "token long, class long, n long") \
        .groupBy("token").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


class Vocabulary:
    """Counts of the frequent tokens, and the totals of each class over all tokens."""

    def __init__(self, counted: DataFrame):
        scale = F.floor(F.log2("n") * 8)
        sizes = counted.groupBy(scale.alias("scale")).agg(F.count("*").alias("tokens")).orderBy(F.desc("scale")).collect()
        room, self.least = FREQUENT_TOKENS, 1 << 62
        for row in sizes:
            room -= row.tokens
            if room < 0:
                break
            self.least = math.ceil(2 ** (row.scale / 8) - 1e-6)
        rows = counted.where(scale >= (F.floor(F.log2(F.lit(self.least)) * 8) if self.least < 1 << 62 else F.lit(1000))) \
            .toPandas().sort_values("token")
        self.tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(self.tokens)
        self.tokens, self.counts = self.tokens[order], rows["n"].to_numpy(np.int64)[order]
        own = np.lexsort((self.tokens, -self.counts))[:OWN_CLASSES]
        self.own = np.full(len(self.tokens), -1)
        self.own[own] = np.arange(len(own))
        self.total, self.kinds = np.zeros(CLASSES), np.zeros(CLASSES)
        for row in counted.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
            self.total[row["class"]], self.kinds[row["class"]] = row.n, row.kinds
        self.all_tokens, self.all_kinds = int(self.total.sum()), int(self.kinds.sum())
        shared = dict(zip(rows["token"], rows["class"]))
        for place in own:                                   # move them out of the class they would share
            home = shared[int(self.tokens[place:place + 1].view(np.int64)[0])]
            self.total[home] -= self.counts[place]
            self.kinds[home] -= 1
            self.total[self.own[place]], self.kinds[self.own[place]] = self.counts[place], 1

    def look_up(self, tokens: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not frequent) and class of each token."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), classes
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known, self.counts[at], 0), np.where(known & (self.own[at] >= 0), self.own[at], classes)


def class_probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights.take(rows[:, 0], axis=0)
    for i in range(1, rows.shape[1]):
        logits += weights.take(rows[:, i], axis=0)
    logits += weights[-1]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _sums_by_row(slope: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of weights in use, and for each the sum of the slopes of the tokens that use it."""
    used = rows.ravel("F").astype(np.int32)
    order = np.argsort(used, kind="stable")
    heads = np.flatnonzero(np.diff(used[order].astype(np.int64), prepend=-1))
    sizes = np.diff(np.append(heads, len(order)))
    largest = np.argsort(-sizes, kind="stable")
    heads, sizes, tokens = heads[largest], sizes[largest], order % len(slope)
    total = slope[tokens[heads]]
    for k in range(1, TOGETHER):                            # the k-th use of all rows at once
        more = np.searchsorted(-sizes, -k)
        total[:more] += slope[tokens[heads[:more] + k]]
    for i in range(np.searchsorted(-sizes, -TOGETHER)):     # the few rows with more uses one by one
        total[i] += slope[tokens[heads[i] + TOGETHER:heads[i] + sizes[i]]].sum(axis=0)
    return used[order[heads]].astype(np.int64), total


def _descend(weights: np.ndarray, power: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step; each row of weights has its own, shrinking rate."""
    slope = class_probabilities(weights, rows)
    slope[np.arange(len(classes)), classes] -= 1
    touched, step = _sums_by_row(slope, rows)
    touched, step = np.append(touched, len(weights) - 1), np.vstack([step, slope.sum(axis=0)])
    power[touched] += (step ** 2).mean(axis=1)
    weights[touched] -= RATE * step / np.sqrt(power[touched, None] + 1)


def number_of_parts(texts: DataFrame, bits: int) -> int:
    """Parts that a column ``text`` is worked on in."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return math.ceil((size + 1) / max(PART_BYTES, TABLES_PER_PART * CLASSES * np.float16().nbytes << bits))


def row_hash(rows: DataFrame) -> Column:
    """A hash over all columns that have one, so copies of a text with other values beside it are spread."""
    return F.xxhash64(*[F.col(f"`{f.name}`") for f in rows.schema if not re.search("map<|variant", f.dataType.simpleString())])


def after_weights(texts: DataFrame, parts: int, weights: DataFrame | None) -> DataFrame:
    """A partition for each part of ``texts``: a copy of the table of weights, then the texts.

    ``texts`` have a column ``place``, by which they are dealt and sorted.  Put first
    are the columns weights and place, which is the number of the chunk for weights.
    """
    rows = texts.withColumn("part", F.pmod(F.shiftright("place", 8), F.lit(parts)).cast("int"))
    if weights is not None:
        copies = weights.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        rows = rows.unionByName(copies, allowMissingColumns=True)
    else:
        rows = rows.withColumn("weights", F.lit(None).cast("binary"))
    return rows.repartitionById(parts, "part").sortWithinPartitions(F.col("weights").isNull(), "place") \
        .select("weights", "place", *[c for c in texts.columns if c != "place"])


def open_part(batches: Iterator[pa.RecordBatch], bits: int) -> tuple[np.ndarray, Iterator[pa.RecordBatch]]:
    """The table of weights at the head of a partition, and the texts that follow."""
    table = np.zeros((1 << bits, CLASSES), np.float32)
    for batch in batches:
        count = len(batch) - batch.column(0).null_count
        for packed, chunk in zip(batch.column(0)[:count], batch.column(1)[:count]):
            at = chunk.as_py() * CHUNK
            table[at:at + CHUNK] = np.frombuffer(packed.as_buffer(), np.float16).reshape(-1, CLASSES)
        if count < len(batch):
            return table, chain([batch.slice(count)], batches)
    return table, iter(())


def average_chunks(learned: DataFrame) -> DataFrame:
    """The table of weights: each row is the mean of all copies, by how often their parts used it."""
    names = ["place", "weights"]

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total, mass = None, None, None

        def finished() -> pa.RecordBatch:
            packed = (total / mass[:, None]).astype(np.float16).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([packed], pa.binary())], names)

        for batch in batches:                               # sorted by chunk
            for place, packed, uses in zip(*(batch.column(i) for i in range(3))):
                if place.as_py() != current:
                    if current is not None:
                        yield finished()
                    current, total, mass = place.as_py(), np.zeros((CHUNK, CLASSES)), np.zeros(CHUNK)
                count = np.frombuffer(uses.as_buffer(), np.float32) + 1e-3      # unused rows stay as they were
                total += np.frombuffer(packed.as_buffer(), np.float16).reshape(-1, CLASSES) * count[:, None]
                mass += count
        if current is not None:
            yield finished()

    return learned.repartition("place").sortWithinPartitions("place").mapInArrow(average, "place long, weights binary")


def train_classes(texts: DataFrame, vocabulary: Vocabulary, bits: int) -> DataFrame:
    """The table of weights in chunks (place, weights); each round learns from another share of ``texts`` (place, text)."""
    words = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rest = open_part(batches, bits)
        power, uses = np.zeros(len(own), np.float32), np.zeros(len(own), np.float32)
        for batch in rest:
            for _, _, data, offsets in text_slices(batch.column(2), CACHED_BYTES):
                tokens, shared, owner = token_stream(data, offsets)
                classes, rows = words.value.look_up(tokens, shared)[1], context_rows(tokens, owner, bits)
                for i in range(0, len(tokens), STEP_TOKENS):
                    _descend(own, power, rows[i:i + STEP_TOKENS], classes[i:i + STEP_TOKENS])
                uses += np.bincount(rows.ravel(), minlength=len(own))
                uses[-1] += len(tokens)
        for chunk in range(len(own) // CHUNK):
            at = slice(chunk * CHUNK, (chunk + 1) * CHUNK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([own[at].astype(np.float16).tobytes()], pa.binary()),
                 pa.array([uses[at].tobytes()], pa.binary())], ["place", "weights", "uses"])

    weights, parts = None, math.ceil(number_of_parts(texts, bits) / ROUNDS)
    for number in range(ROUNDS):
        share = texts.where(F.pmod("place", F.lit(ROUNDS)) == number)
        learned = after_weights(share, parts, weights).mapInArrow(learn, "place long, weights binary, uses binary")
        weights = materialize(average_chunks(learned))
    return weights


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", carry: list[str] | None = None,
                name: str = "likelihood") -> DataFrame:
    """Add a struct ``name``: n_tokens, n_known, train_tokens, base_score and score.

    Both scores are base-10 logarithms of the text's probability: base_score by
    single-token counts with one added to each, score by the model.  NULL and
    empty texts consist of the end token.  Without training texts no token is
    known and all classes are equally likely.  ``docs`` may be empty, repeat rows
    or have further columns.  Both tables are read several times; store them first if
    they are costly to compute.
    """
    learned = training.select(F.col(f"`{text}`").cast("string").alias("text"), row_hash(training).alias("place"))
    counted = materialize(count_tokens(learned))
    vocabulary = Vocabulary(counted)
    shared, bits = docs.sparkSession.sparkContext.broadcast(vocabulary), row_bits(learned)
    weights = train_classes(learned, vocabulary, bits)

    def score(texts: pa.Array, table: np.ndarray) -> pa.StructArray:
        words, numbers, rare_tokens, rare_sizes = shared.value, [], [], []
        within_class = np.log10(words.total + words.kinds + 1)
        for first, last, data, offsets in text_slices(texts, CACHED_BYTES):
            n = last - first
            tokens, classes, owner = token_stream(data, offsets)
            counts, classes = words.look_up(tokens, classes)
            rows, value = context_rows(tokens, owner, bits), np.empty(len(tokens))
            for i in range(0, len(tokens), STEP_TOKENS):
                chance = class_probabilities(table, rows[i:i + STEP_TOKENS])
                value[i:i + STEP_TOKENS] = np.log10(chance[np.arange(len(chance)), classes[i:i + STEP_TOKENS]] + 1e-30)
            numbers.append([np.bincount(owner, minlength=n), np.bincount(owner[counts > 0], minlength=n),
                            np.bincount(owner, np.log10(counts + 1), minlength=n),
                            np.bincount(owner, value - within_class[classes], minlength=n)])
            rare_tokens.append(tokens[counts == 0].view(np.int64))
            rare_sizes.append(np.bincount(owner[counts == 0], minlength=n))
        columns = [np.concatenate(x) for x in zip(*numbers)] if numbers else [np.zeros(0)] * 4
        ends = np.cumsum(np.concatenate([[0], *rare_sizes])).astype(np.int32)
        rare = pa.array(np.concatenate(rare_tokens) if rare_tokens else np.zeros(0, np.int64))
        found = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64()),
                 pa.array(columns[3], pa.float64()), pa.ListArray.from_arrays(pa.array(ends), rare)]
        return pa.StructArray.from_arrays(found, fields.fieldNames())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rest = open_part(batches, bits)
        for batch in rest:
            for part in batch_parts(batch):
                yield pa.RecordBatch.from_arrays([part.column(3), score(part.column(2), table)], ["row", "part"])

    long, double = T.LongType(), T.DoubleType()
    fields = T.StructType([T.StructField("n_tokens", long), T.StructField("n_known", long), T.StructField("counts", double),
                           T.StructField("rest", double), T.StructField("rare", T.ArrayType(long))])
    columns = [c for c in (docs.columns if carry is None else carry) if c != name]
    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                        row_hash(docs).alias("place"))
    schema = T.StructType([texts.schema["row"], T.StructField("part", fields)])
    # Row numbers hold because they are given to rows that are already stored.
    scored = materialize(after_weights(texts, number_of_parts(texts, bits), weights).mapInArrow(work, schema)) \
        .withColumn("number", F.monotonically_increasing_id())
    rare = (scored.select("number", F.explode("part.rare").alias("token"))
            .join(counted.select("token", "n"), "token").groupBy("number")
            .agg(F.count("*").alias("n_known"), F.sum(F.log10(F.col("n") + 1)).alias("counts")))
    known = scored.join(rare.withColumnRenamed("number", "of"), F.col("number") == F.col("of"), "left")
    counts = F.col("part.counts") + F.coalesce(rare["counts"], F.lit(0.0))
    one = math.log10(vocabulary.all_tokens + vocabulary.all_kinds + 1)
    return known.select("row.*", F.struct(
        F.col("part.n_tokens").alias("n_tokens"),
        (F.col("part.n_known") + F.coalesce(rare["n_known"], F.lit(0))).alias("n_known"),
        F.lit(vocabulary.all_tokens).cast("long").alias("train_tokens"),
        (counts - F.col("part.n_tokens") * one).alias("base_score"), (counts + F.col("part.rest")).alias("score")).alias(name))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, docs.where(~held_out("doc_id", 7, 2)), carry=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "likelihood.*")
