"""Groups of near-duplicate documents by MinHash.

A text is the set of its distinct word shingles.  Texts with equal sets are
merged first.  The smallest values of many universal hash functions sign each
set; sets that agree in a whole band of values become candidates, those whose
signatures agree too little are dropped, and the rest is confirmed on full sets.
Connected components join the links into groups.

A bucket's smallest set is its hub.  Buckets with the same hub are examined together,
inside a task that gives back only the links that join components, so the pairs of a
large group are never rows.  Groups too large for a task are split into blocks, and
every two blocks meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import (Spans, annotate, broadcast_small, grams, mix, read_table, spaced_words,
                                 text_slices, word_spans)
from starloom.session import materialize

BANDS, ROWS = 28, 5         # a pair of similarity 0.8 shares no band once in 68,000 times
SHARE_AT_LEAST = 0.62       # of equal signature values; over 5 standard deviations below 0.8
SHINGLE_WORDS = 5
SIMILARITY = 80             # percent

_PRIME = np.uint64((1 << 31) - 1)
_HASHES = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(2, -1) % _PRIME
TASK_SHINGLES = 4_000_000   # of the sets that one task compares with each other (32 MB)
_FIRST = 8                  # sets compared with all others before those of the largest component are passed over


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each document, sorted, and their document indexes.

    A text of fewer words is a single shingle; one without words has none.
    """
    starts, ends, docs = word_spans(data, offsets, spaced_words())
    hashes = Spans(data, lower=True).hash(starts, ends)
    found, at = grams(hashes, docs, words)
    owner = docs[at]
    counts = np.bincount(docs, minlength=len(offsets) - 1)
    heads = np.concatenate([[0], np.cumsum(counts)])[:-1]
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        if len(short):
            whole = hashes[heads[short]]
            for i in range(1, n):
                whole = mix(whole * np.uint64(31) + hashes[heads[short] + i])
            found, owner = np.concatenate([found, whole + np.uint64(n)]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


def _digests(shingles: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """A number for each set, equal for equal sets."""
    sizes = np.diff(np.append(heads, len(shingles))).astype(np.uint64)
    return mix(np.add.reduceat(mix(shingles), heads) + sizes).view(np.int64)


def _signatures(shingles: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """For each set the smallest value of each hash function, as 32-bit numbers."""
    small = (shingles >> np.uint64(33)) % _PRIME
    out = np.empty((len(heads), BANDS * ROWS), np.uint32)
    for i in range(BANDS * ROWS):
        out[:, i] = np.minimum.reduceat((small * _HASHES[0, i] + _HASHES[1, i]) % _PRIME, heads)
    return out


def sign_sets(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Key, size and digest of each document's shingle set, and its signature."""
    def work(texts: pa.Array) -> list:
        sizes, digests, signatures = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [b""] * len(texts)
        for first, last, data, offsets in text_slices(texts):
            shingles, owner = shingle_sets(data, offsets, words)
            if len(owner):
                heads = np.flatnonzero(np.diff(owner, prepend=-1))
                rows = first + owner[heads]
                sizes[rows] = np.diff(np.append(heads, len(owner)))
                digests[rows] = _digests(shingles, heads)
                for row, signature in zip(rows, _signatures(shingles, heads)):
                    signatures[row] = signature.tobytes()
        return [pa.array(sizes), pa.array(digests), pa.array(signatures, pa.binary())]

    fields = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
                           T.StructField("signature", T.BinaryType())])
    keyed = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return annotate(keyed, "text", ["id"], "found", fields, work).select("id", "found.*")


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(len(batch), BANDS, ROWS)
        value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(batch), BANDS))
        for i in range(ROWS):
            value = mix(value * np.uint64(31) + signatures[:, :, i].astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(value.ravel().view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))],
            ["bucket", "set_id"])


def _full_sets(holders: DataFrame, docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """The shingles of each set of ``holders`` (id, set_id), read from the text of that id."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            for first, _, data, offsets in text_slices(batch.column(1)):
                shingles, owner = shingle_sets(data, offsets, words)
                if not len(owner):
                    continue
                heads = np.flatnonzero(np.diff(owner, prepend=-1))
                ends, found = np.append(heads[1:], len(owner)), _digests(shingles, heads)
                # A key may be repeated with other texts, whose sets are not meant.
                right = np.flatnonzero(found == wanted[first + owner[heads]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[right]), pa.array([shingles[heads[i]:ends[i]].tobytes() for i in right], pa.binary())],
                    ["set_id", "shingles"])

    texts = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    return texts.join(broadcast_small(holders), "id").select("set_id", "text").mapInArrow(
        work, "set_id long, shingles binary")


def _links_within(percent: int):
    def find(table: pa.Table) -> pa.Table:
        """Links (a, b) that connect all sets of the table which are connected by links among them.

        A set is compared with all others of fitting size: first by signature, then
        in full.  Sets already joined to the largest component are passed over, as
        whatever else is linked to them gets compared with them in its own turn.
        """
        columns = [table.column(c).combine_chunks() for c in ("set_id", "signature", "shingles")]
        names = columns[0].to_numpy()
        signatures = np.frombuffer(b"".join(columns[1].to_pylist()), np.uint32).reshape(len(names), -1)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in columns[2]]
        order = np.argsort([len(x) for x in sets], kind="stable")
        names, signatures, sets = names[order], signatures[order], [sets[i] for i in order]
        sizes = np.array([len(x) for x in sets])
        heads = np.cumsum(sizes)[:-1]
        values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(numbers.astype(np.int32), heads)
        present = np.zeros(len(values), bool)
        component, largest, links = np.arange(len(sets)), 0, []
        for turn, x in enumerate(np.random.default_rng(0).permutation(len(sets))):
            if turn == _FIRST:
                largest = np.flatnonzero(component == np.argmax(np.bincount(component)))[0]
            if turn >= _FIRST and component[x] == component[largest]:
                continue
            low = np.searchsorted(100 * sizes, percent * sizes[x])
            high = np.searchsorted(percent * sizes, 100 * sizes[x], "right")
            near = low + np.flatnonzero((signatures[low:high] == signatures[x]).mean(axis=1) >= SHARE_AT_LEAST)
            near = near[component[near] != component[x]]
            if not len(near):
                continue
            present[sets[x]] = True
            starts = np.cumsum(sizes[near]) - sizes[near]
            common = np.add.reduceat(present[np.concatenate([sets[y] for y in near])], starts, dtype=np.int64)
            present[sets[x]] = False
            linked = near[100 * common >= percent * (sizes[x] + sizes[near] - common)]
            joined, one_each = np.unique(component[linked], return_index=True)
            links += [(names[x], names[y]) for y in linked[one_each]]
            component[np.isin(component, joined)] = component[x]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return find


def _links(classes: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Links (a, b) between set ids, enough to connect all sets that links connect."""
    members = classes.select("set_id", "signature").mapInArrow(_band_rows, "bucket long, set_id long")
    hubs = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("set_id").alias("hub")).where("n > 1")
    groups = materialize(members.join(hubs, "bucket").select("hub", "set_id").distinct())
    wanted = groups.select("set_id").distinct()
    sets = _full_sets(classes.join(wanted, "set_id").select(F.col("first_id").alias("id"), "set_id"),
                      docs, key, text, words)

    sized = groups.join(classes.select("set_id", "n_shingles", "signature"), "set_id")
    # Few hubs need blocks, so their numbers are sent to all tasks and no hub's sets meet in one.
    blocks = broadcast_small(sized.groupBy("hub").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > TASK_SHINGLES)
                             .select("hub", F.ceil(2 * F.col("total") / TASK_SHINGLES).cast("int").alias("blocks")))
    placed = sized.join(blocks, "hub", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .where("blocks = 1 or block != other") \
        .select("set_id", "signature", "hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return placed.join(sets, "set_id").groupBy("hub", "i", "j").applyInArrow(_links_within(percent), "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """Label (node, component) for every node of the links (a, b); the label is the smallest node.

    Alternates two steps until nothing changes.  Large-star links the larger
    neighbours of every node to its smallest one, small-star the smaller ones.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else \
            edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        return moved.where("a != b").distinct()

    def summary(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(links.select("a", "b").where("a != b").distinct())
    before = None
    while (now := summary(edges)) != before:
        before = now
        edges = materialize(star(star(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                          percent: int = SIMILARITY) -> DataFrame:
    """One row per document: key, n_shingles, component_id (smallest key of its group) and kept.

    Documents are linked when their shingle sets share ``percent`` of their union.
    NULL and empty texts, and those of white space, have no shingles and are
    groups of their own.  Rows without a key count for their group's links, have
    a component only through others, and are not kept.  Rows that repeat a key
    and its text are kept or not together.  ``docs`` may be empty.
    """
    signed = materialize(sign_sets(docs, key, text, words))
    classes = materialize(signed.where("n_shingles > 0 and id is not null").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature")))
    labels = connected_components(_links(classes, docs, key, text, words, percent))
    grouped = classes.select("set_id", "first_id").join(
        labels.select(F.col("node").alias("set_id"), "component"), "set_id", "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(least, "component").select("set_id", "component_id")
    found = signed.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")) \
        .join(names, "set_id", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of two words."""
    return group_near_duplicates(read_table(spark, folder, "documents"), words=2)
