"""Toxicity scores from the most similar labelled examples.

Examples and texts are TF-IDF vectors over terms (words and the beginnings of
words) that labelled toxic text uses far more often than other text.  The nearest
examples by cosine are found exactly with an inverted index whose lists are cut
into blocks of examples: the largest weight a block holds for each term bounds
every cosine in it, so blocks that cannot hold a nearest example are skipped.
The neighbours vote by similarity, against the overall share of toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import Spans, annotate, read_table, text_slices, within, word_spans
from starloom.llm.language_id import held_out

EXAMPLES = 8_000            # labelled examples of each class that the classifier is fitted on, at most
TERMS = 8_192               # terms of the vectors, at most
MIN_RATIO = 8.0             # times that a term's share of toxic examples exceeds that of others
MIN_EVIDENCE = 12.0         # log-likelihood ratio against chance, so that rare words don't pass by accident
PREFIX_BYTES = (4, 5)
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5          # similarity that the overall share of toxic examples votes with
BLOCK = 64
THRESHOLD = 0.3

_WORD = np.array([b >= 128 or 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document index of each word and each beginning of a longer word."""
    starts, ends, docs = word_spans(data, offsets, _WORD)
    spans = Spans(data, lower=True)
    found, owner = [spans.hash(starts, ends)], [docs]
    for size in PREFIX_BYTES:
        longer = ends - starts > size
        found.append(spans.hash(starts[longer], starts[longer] + size) ^ np.uint64(size))
        owner.append(docs[longer])
    return np.concatenate(found), np.concatenate(owner)


def _counted(known: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """Document, term number and frequency of the ``known`` (sorted) terms of each document."""
    hashes, owner = _terms(data, offsets)
    if not len(known):
        return owner[:0], owner[:0], owner[:0]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    pairs, times = np.unique(owner[hit] * len(known) + at[hit], return_counts=True)
    return pairs // len(known), pairs % len(known), times


@dataclass
class ExampleIndex:
    """Inverted lists over examples, and for each term and block the largest weight."""

    terms: np.ndarray           # hashes, sorted
    idf: np.ndarray
    prior: float
    ids: list[str]
    toxic: np.ndarray
    lists: list[tuple[np.ndarray, np.ndarray]]
    most: np.ndarray            # terms x blocks

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the largest cosine, equal ones by position."""
        bounds = weights @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")
        best, score = np.zeros(0, np.int64), np.zeros(0, np.float32)
        step = 16                       # blocks that are scored together
        for first in range(0, len(order), step):
            blocks = order[first:first + step]
            if bounds[blocks[0]] <= 0 or len(best) == k and bounds[blocks[0]] < score[-1]:
                break
            place = np.full(self.most.shape[1], -1)
            place[blocks] = np.arange(len(blocks))
            sums = np.zeros(len(blocks) * BLOCK, np.float32)
            for term, weight in zip(terms, weights):
                examples, values = self.lists[term]
                slot = place[examples // BLOCK]
                sums[slot[slot >= 0] * BLOCK + examples[slot >= 0] % BLOCK] += weight * values[slot >= 0]
            used = np.flatnonzero(sums > 0)
            best = np.concatenate([best, blocks[used // BLOCK] * BLOCK + used % BLOCK])
            score = np.concatenate([score, sums[used]])
            top = np.lexsort((best, -score))[:k]
            best, score = best[top], score[top]
        return best, score


def choose_examples(labels: DataFrame, key: str, toxic: str) -> DataFrame:
    """At most EXAMPLES keys of each class, taken by a hash of the key."""
    known = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).dropna()
    return known.where("toxic = 1").orderBy(F.xxhash64("key"), "key").limit(EXAMPLES).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("key"), "key").limit(EXAMPLES))


def build_index(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                toxic: str = "toxic") -> ExampleIndex:
    """Choose terms and examples from the labelled documents, and IDF from all documents."""
    spark = docs.sparkSession
    chosen = choose_examples(labels, key, toxic)
    examples = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(chosen), "key").select(F.col("key").cast("string").alias("key"), "toxic", "text")
    share = labels.select(F.col(toxic).cast("double").alias("toxic")).agg(F.avg("toxic")).first()[0] or 0.0

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labelled = batch.column(1).to_numpy()
            for first, _, data, offsets in text_slices(batch.column(2)):
                hashes, owner = _terms(data, offsets)
                _, once = np.unique(within(hashes, owner), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[once].view(np.int64)), pa.array(labelled[first + owner[once]].astype(np.int64))],
                    ["term", "toxic"])

    sizes = {row.toxic: row.n for row in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    ratio = (F.col("bad") / max(bad, 1)) / ((F.col("good") + 0.5) / (good + 1))
    uses, odds = F.col("bad") + F.col("good"), max(bad, 1) / max(bad + good, 2)
    evidence = F.col("bad") * F.log(F.col("bad") / (uses * odds)) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / (uses * (1 - odds)))).otherwise(0)
    picked = (examples.mapInArrow(distinct_terms, "term long, toxic long").groupBy("term")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where("bad > 0").where((ratio >= MIN_RATIO) & (evidence >= MIN_EVIDENCE))
              .orderBy(evidence.desc(), "term").limit(TERMS).collect())
    terms = np.sort(np.array([row.term for row in picked], np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast(terms)

    def document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            seen[-1] += len(batch)
            for _, _, data, offsets in text_slices(batch.column(0)):
                seen[:-1] += np.bincount(_counted(shared.value, data, offsets)[1], minlength=len(shared.value))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["term", "n"])

    seen = np.zeros(len(terms) + 1)
    for row in (docs.select(F.col(text).cast("string")).mapInArrow(document_frequency, "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        seen[row.term] = row.n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column(2)):
                owner, term, times = _counted(shared.value, data, offsets)
                rows = pa.array(first + owner)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows),
                                                  pa.array(term), pa.array(times)], ["key", "toxic", "term", "n"])

    rows = examples.mapInArrow(vectors, "key string, toxic int, term long, n long").toPandas()
    rows = rows.drop_duplicates(["key", "term"]).sort_values(["key", "term"])
    names, which = np.unique(rows["key"].to_numpy(str), return_inverse=True)
    term, weight = rows["term"].to_numpy(int), np.sqrt(rows["n"].to_numpy(float)) * idf[rows["term"].to_numpy(int)]
    length = np.sqrt(np.bincount(which, weight ** 2, minlength=len(names)))
    weight = (weight / length[which]).astype(np.float32)
    label = np.zeros(len(names))
    label[which] = rows["toxic"]
    most = np.zeros((len(terms), len(names) // BLOCK + 1), np.float32)
    np.maximum.at(most, (term, which // BLOCK), weight)
    order = np.lexsort((which, term))
    cuts = np.searchsorted(term[order], np.arange(len(terms) + 1))
    lists = [(which[order[a:b]], weight[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
    return ExampleIndex(terms, idf, float(share), names.tolist(), label, lists, most)


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text", carry: list[str] | None = None,
                   name: str = "toxicity") -> DataFrame:
    """Add a struct ``name`` with a score from 0 to 1 and the keys of the nearest examples.

    NULL and empty texts, and texts without any of the terms, have no neighbours
    and a fifth of the overall share of toxic examples as their score.  Equal
    texts get equal scores; ``docs`` may be empty or have further columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def work(texts: pa.Array) -> list:
        index = shared.value
        scores, evidence = np.full(len(texts), index.prior / 5), [[] for _ in range(len(texts))]
        for first, _, data, offsets in text_slices(texts):
            owner, term, times = _counted(index.terms, data, offsets)
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            for a, b in zip(heads, np.append(heads[1:], len(owner))):
                weight = np.sqrt(times[a:b]) * index.idf[term[a:b]]
                near, cosine = index.nearest(term[a:b], (weight / np.linalg.norm(weight)).astype(np.float32), NEIGHBOURS)
                votes = float(cosine @ index.toxic[near]) + PRIOR_WEIGHT * index.prior
                scores[first + owner[a]] = votes / (float(cosine.sum()) + PRIOR_WEIGHT)
                evidence[first + owner[a]] = [index.ids[i] for i in near[:3]]
        return [pa.array(np.clip(scores, 0, 1)), pa.array(evidence, pa.list_(pa.string()))]

    fields = T.StructType([T.StructField("score", T.DoubleType()),
                           T.StructField("evidence", T.ArrayType(T.StringType()))])
    return annotate(docs, text, carry, name, fields, work)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    index = build_index(docs, read_table(spark, folder, "labels").where(~held_out("doc_id", 4, 2)))
    scored = score_toxicity(docs, index, carry=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"), "toxicity.evidence")
