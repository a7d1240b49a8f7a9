"""Find passages of benchmark items inside documents by multi-pattern search.

Texts are reduced to lower-case words.  A test string is a run of 13 words of an
item (the whole item if it is shorter).  All test strings of similar length are
looked for at once, after Wu and Manber: a table tells for the last bytes of the
search window how far it can move on, so most bytes are never looked at; where it
cannot move, a table by the hash of those bytes names the few test strings that
are then compared directly.  Many stretches of text advance side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import annotate, read_table

WINDOW_WORDS = 13
BLOCK_BYTES = 1 << 20       # benchmark text held by a task at once
_TABLE_BITS = 21
_STRETCH = 4096

# Letters, digits and every byte of a non-ASCII character make words; A-Z are lowered.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class PatternGroup:
    """Shift and suffix tables for test strings of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.least = m = min(map(len, patterns))
        self.block = min(8, m)
        self.shift = np.full(1 << _TABLE_BITS, m - self.block + 1, np.int32)
        heads = np.frombuffer(b"".join(p[:m] for p in patterns), np.uint8).reshape(-1, m)
        padded = np.concatenate([np.zeros((len(heads), 8), np.uint8), heads], axis=1)
        for end in range(self.block, m + 1):
            last = np.ascontiguousarray(padded[:, end:end + 8]).view("<u8")[:, 0]
            np.minimum.at(self.shift, self.bucket(last), m - end)
        self.buckets = defaultdict(list)
        for slot, pattern in zip(self.bucket(last).tolist(), patterns):
            self.buckets[slot].append(pattern)

    def bucket(self, last: np.ndarray) -> np.ndarray:
        kept = last >> np.uint64(8 * (8 - self.block))
        return ((kept * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield each (start, test string) that occurs in ``text``, which begins with 8 zero bytes."""
        size = len(text)
        if size < 8 + self.least:
            return
        ending = np.ndarray((size - 7,), "<u8", text, strides=(1,))      # the 8 bytes before position i + 8
        at = np.arange(8 + self.least, size + 1, _STRETCH)               # ends of the search windows
        stop = np.minimum(at + _STRETCH, size + 1)
        while len(at):
            slots = self.bucket(ending[at - 8])
            move = self.shift[slots]
            for i in np.flatnonzero(move == 0):
                start = int(at[i]) - self.least
                for pattern in self.buckets.get(int(slots[i]), ()):
                    if text.startswith(pattern, start):
                        yield start, pattern
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]


class PatternIndex:
    """The test strings of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.items = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                self.items[b" " + b" ".join(words[i:i + window]) + b" "].add(item)
        by_length = defaultdict(list)
        for pattern in self.items:
            by_length[len(pattern).bit_length()].append(pattern)
        self.groups = [PatternGroup(x) for x in by_length.values()]

    def find(self, docs: list[list[bytes]]) -> list[tuple[set[int], set[str]]]:
        """For each document the indexes of its words that are hit, and the items found."""
        joined = [b" " + b" ".join(words) + b" " for words in docs]
        text = bytes(8) + b"".join(joined)
        starts = np.cumsum([8, *map(len, joined)])
        found = [(set(), set()) for _ in docs]
        for group in self.groups:
            for at, pattern in group.search(text):
                doc = int(np.searchsorted(starts, at, "right")) - 1
                word = text.count(b" ", int(starts[doc]), at)
                found[doc][0].update(range(word, word + pattern.count(b" ") - 1))
                found[doc][1].update(x for x in self.items[pattern] if x is not None)
        return found


def benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size; at least one block, even if there are no items."""
    block, size = [], 0
    rows = benchmark.select(F.col(f"`{item}`").cast("string"), F.col(f"`{text}`").cast("string"))
    for row in rows.toLocalIterator():
        if block and size + len(row[1] or "") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", carry: list[str] | None = None, name: str = "contamination",
                       window: int = WINDOW_WORDS) -> DataFrame:
    """Add a struct ``name``: n_words, n_hit (words inside test strings) and the items found.

    The benchmark is taken in blocks, each held whole by every task; the
    documents pass once per block.  NULL and empty texts have no words and no
    hits.  An item without an id still counts for n_hit but is not listed; items
    without words match nothing; items with equal ids count as one.  Either
    table may be empty, repeat rows or have further columns.
    """
    fields = T.StructType([T.StructField("n_words", T.LongType()),
                           T.StructField("hit", T.ArrayType(T.IntegerType())),
                           T.StructField("items", T.ArrayType(T.StringType()))])
    spark, result = docs.sparkSession, docs
    wanted = [c for c in (docs.columns if carry is None else carry) if c != name]
    parts: list[str] = []
    for number, block in enumerate(benchmark_blocks(benchmark, item, item_text)):
        index = spark.sparkContext.broadcast((block, window))
        part = f"{name}\x00{number}"
        result = annotate(result, text, list(dict.fromkeys([*wanted, text, *parts])), part, fields, _finder(index))
        parts.append(part)
    found = [F.col(f"`{p}`") for p in parts]
    union = found[0] if len(found) == 1 else F.struct(
        found[0]["n_words"].alias("n_words"),
        F.array_distinct(F.flatten(F.array(*[x["hit"] for x in found]))).alias("hit"),
        F.array_distinct(F.flatten(F.array(*[x["items"] for x in found]))).alias("items"))
    return result.select(*[F.col(f"`{c}`") for c in wanted], union.alias("union")).select(
        *[F.col(f"`{c}`") for c in wanted],
        F.struct(F.col("union.n_words"), F.size("union.hit").cast("long").alias("n_hit"),
                 F.col("union.items")).alias(name))


def _finder(shared):
    state: list[PatternIndex] = []

    def work(texts: pa.Array) -> list:
        if not state:
            state.append(PatternIndex(*shared.value))
        counts, hits, items, group, size = [], [], [], [], 0

        def flush() -> None:
            for words, (hit, found) in zip(group, state[0].find(group)):
                counts.append(len(words))
                hits.append(sorted(hit))
                items.append(sorted(found))
            group.clear()

        for value in texts:
            value = value.as_py()
            group.append(words_of(value))
            size += len(value or "")
            if size > 1 << 20:
                flush()
                size = 0
        flush()
        return [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                pa.array(items, pa.list_(pa.string()))]

    return work


def contaminated(found: str, share: int = 20):
    """True where at least one word in ``share`` lies inside a test string."""
    return (F.col(f"{found}.n_hit") > 0) & (share * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                               carry=["doc_id"])
    items = F.array_sort("contamination.items")
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit",
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        contaminated("contamination").alias("contaminated"))
