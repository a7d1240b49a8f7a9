"""Language identification by the nearest centroid.

Texts become normalised TF-IDF vectors of hashed byte bigrams and trigrams.  Each
language is described by a few centroids, found by clustering a bounded sample of
its texts, and a text gets the language of the centroid with the largest cosine.
Texts that are far from every centroid are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import annotate, read_table, text_slices

FEATURE_BITS = 12
CENTROIDS = 3                   # per language
SAMPLE_PER_LANGUAGE = 1500      # different texts that the centroids of a language are fitted on, about
REJECT_BELOW = 0.08             # cosine under which a text resembles no language
UNDETERMINED = "und"
_ROWS = 256

# ASCII characters other than letters only part words.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each hashed bigram and trigram occurs in each document."""
    size, n = 1 << FEATURE_BITS, len(offsets) - 1
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    wide, total = _LETTERS[data], np.zeros(n * size, np.int64)
    pair = wide[:-1] | wide[1:] << np.uint32(8)
    for gram, width in ((pair, 2), (pair[:-1] | wide[2:] << np.uint32(16) if len(pair) else pair, 3)):
        if len(data) >= width:
            slot = ((gram + np.uint32(width << 24)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
            whole = owner[:len(gram)] == owner[width - 1:]
            for i in range(1, width):                       # no two gaps side by side
                whole &= (wide[i - 1:len(gram) + i - 1] != 32) | (wide[i:len(gram) + i] != 32)
            total += np.bincount((owner[:len(gram)] * np.int64(size) + slot)[whole], minlength=n * size)
    return total.reshape(n, size)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts, dtype=np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))


def inverse_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """IDF of each feature over all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
        for batch in batches:
            for first, last, data, offsets in text_slices(_lower(batch.column(0)), rows=_ROWS):
                seen[:-1] += (gram_counts(data, offsets) > 0).sum(axis=0)
                seen[-1] += last - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["feature", "n"])

    rows = (docs.select(F.col(text).cast("string")).mapInArrow(count, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).collect())
    seen = np.zeros((1 << FEATURE_BITS) + 1)
    for row in rows:
        seen[row.feature] = row.n
    return np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + np.float32(0.1)


def fit_centroids(docs: DataFrame, text: str, lang: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, one for each centroid, the centroids, and the IDF they use."""
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    idf = inverse_frequencies(known, "text")
    shared = docs.sparkSession.sparkContext.broadcast(idf)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # Copies count once, so that a text repeated millions of times leaves room for the others.
    sizes = known.select("lang", F.xxhash64("text").alias("key")).distinct().groupBy("lang").agg(F.count("*").alias("n"))
    sample = (known.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < SAMPLE_PER_LANGUAGE)
              .select("lang", "text").distinct())

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows["text"].sort_values())
        vectors = np.concatenate([unit_vectors(gram_counts(data, offsets), shared.value)
                                  for _, _, data, offsets in text_slices(_lower(texts), rows=_ROWS)])
        centres = vectors[np.linspace(0, len(vectors) - 1, min(CENTROIDS, len(vectors))).astype(int)]
        for _ in range(8):
            nearest = (vectors @ centres.T).argmax(axis=1)
            sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centre
                             for k, centre in enumerate(centres)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [x.astype(np.float32).tobytes() for x in centres]})

    found = sorted((r.lang, bytes(r.centre)) for r in
                   sample.groupBy("lang").applyInPandas(cluster, "lang string, centre binary").collect())
    centres = np.array([np.frombuffer(c, np.float32) for _, c in found], np.float32)
    return [name for name, _ in found], centres.reshape(-1, 1 << FEATURE_BITS), idf


def identify_language(docs: DataFrame, examples: DataFrame, text: str = "text", lang: str = "lang",
                      carry: list[str] | None = None, name: str = "language",
                      reject_below: float = REJECT_BELOW) -> DataFrame:
    """Add a struct ``name`` with lang, score (a cosine) and rejected.

    ``examples`` has texts with their languages; rows with a NULL in either teach
    nothing.  A text that is NULL or has no letter is of language ``und``, with
    score 0, and rejected; so is every text when nothing was learned.  Of equal
    cosines the alphabetically first language wins.  ``docs`` may be empty,
    repeat rows or have further columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_centroids(examples, text, lang))

    def work(texts: pa.Array) -> list:
        names, centres, idf = shared.value
        best, score = np.zeros(len(texts), int), np.zeros(len(texts), np.float64)
        lettered = pc.fill_null(pc.match_substring_regex(texts.cast(pa.large_string()), r"\p{L}"), False)
        lettered = lettered.to_numpy(zero_copy_only=False) & bool(names)
        for first, last, data, offsets in text_slices(_lower(texts), rows=_ROWS) if names else ():
            cosines = unit_vectors(gram_counts(data, offsets), idf) @ centres.T
            best[first:last], score[first:last] = cosines.argmax(axis=1), cosines.max(axis=1)
        score = np.where(lettered, np.clip(score, 0, 1), 0)
        langs = [names[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
        return [pa.array(langs, pa.string()), pa.array(score), pa.array(~lettered | (score < reject_below))]

    fields = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("rejected", T.BooleanType())])
    return annotate(docs, text, carry, name, fields, work)


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs, docs.where(~held_out("doc_id", 3, 1)), carry=["doc_id"])
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected")
