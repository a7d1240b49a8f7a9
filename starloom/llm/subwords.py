"""Encode texts with a SentencePiece BPE model, and decode them again.

No piece continues from a letter into a space, so a text falls into runs of
spaces with the word that follows, and each distinct run is encoded once.  The
runs of a batch are joined into one text whose suffixes are sorted.  Binary search
finds where every piece of the vocabulary occurs; these occurrences, ordered by
position, are the edges of a lattice, which is relaxed from single characters by
taking the best edge over two neighbouring symbols until none is left.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import annotate, read_table

SPACE = "▁"
GROUP_CHARS = 1 << 21       # characters of text that are encoded together
PART_CHARS = 1 << 17        # characters of a long text that are split into runs at once
LATTICE_CHARS = 1 << 17     # characters of distinct runs in one lattice
REMEMBERED = 400_000        # runs whose tokens a task keeps
REMEMBERED_CHARS = 1 << 22  # and their characters
LONG_SPACES = 256           # characters from which a run that begins with several spaces is relaxed on its own
_GAP = 0x110000             # between runs; no character has this number
_NEVER = np.int32(2**31 - 1)


class Pieces:
    """The vocabulary of a model: strings, ranks (smaller merges first) and byte pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        count = processor.get_piece_size()
        self.strings = [processor.id_to_piece(i) for i in range(count)]
        byte_ids = [i for i in range(count) if processor.is_byte(i)]
        self.bytes = np.array(byte_ids if len(byte_ids) == 256 else [processor.unk_id()] * 256, np.int32)
        normal = [i for i in range(count) if not (processor.is_byte(i) or processor.is_control(i)
                                                  or processor.is_unknown(i) or processor.is_unused(i))]
        scores = np.array([processor.get_score(i) for i in range(count)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.ids = np.array(sorted(normal, key=lambda i: self.strings[i]), np.int32)
        self.lengths = np.array([len(self.strings[i]) for i in self.ids], np.int64)
        self.longest = int(self.lengths.max())
        self.chars = np.zeros((len(self.ids), self.longest), np.uint32)
        for row, i in enumerate(self.ids):
            self.chars[row, :self.lengths[row]] = list(map(ord, self.strings[i]))
        if any(SPACE in self.strings[i].lstrip(SPACE) for i in normal):
            raise ValueError("pieces with a space after a letter are not supported")
        self.decoded = [s.replace(SPACE, " ").encode() for s in self.strings]
        for value, i in enumerate(byte_ids):
            self.decoded[i] = bytes([value])


def suffix_order(chars: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` characters that follow them, by prefix doubling."""
    rank, span = chars.astype(np.int64), 1
    while span < depth:
        later = np.zeros(len(rank), np.int64)
        later[:-span] = rank[span:] + 1
        rank = np.unique(rank * (max(len(rank), _GAP) + 2) + later, return_inverse=True)[1]
        span *= 2
    return np.argsort(rank, kind="stable")


def occurrences(chars: np.ndarray, pieces: Pieces) -> np.ndarray:
    """A table of the piece that begins at each position with each length, or -1."""
    order = suffix_order(chars, pieces.longest)
    padded = np.append(chars, np.full(pieces.longest, _GAP, np.uint32))
    low, high = np.zeros(len(pieces.ids), np.int64), np.full(len(pieces.ids), len(order))

    def bound(want: np.ndarray, depth: int, live: np.ndarray, after: bool) -> np.ndarray:
        a, b = low[live].copy(), high[live].copy()
        while (open_ := a < b).any():
            middle = (a + b) // 2
            value = padded[order[np.minimum(middle, len(order) - 1)] + depth]
            right = open_ & ((value <= want) if after else (value < want))
            a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
        return a

    for depth in range(pieces.longest):
        live = np.flatnonzero((pieces.lengths > depth) & (low < high))
        want = pieces.chars[live, depth]
        low[live], high[live] = bound(want, depth, live, False), bound(want, depth, live, True)
    sizes = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(sizes)), sizes)
    slots = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
    table = np.full((len(chars), pieces.longest), -1, np.int32)
    table[order[slots], pieces.lengths[which] - 1] = pieces.ids[which]
    return table


def relax_in_order(table: np.ndarray, head: int, end: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each symbol of one run, taking the best edge of the whole run each time, the leftmost first."""
    ends, before, edges = {i: i + 1 for i in range(head, end)}, {i: i - 1 for i in range(head, end)}, []

    def offer(first: int) -> None:
        middle = ends[first]
        last = ends.get(middle)
        if last is not None and last - first <= pieces.longest and (piece := table[first, last - first - 1]) >= 0:
            heapq.heappush(edges, (int(pieces.rank[piece]), first, middle, last))

    for i in range(head, end):
        offer(i)
    while edges:
        _, first, middle, last = heapq.heappop(edges)
        if ends.get(first) != middle or ends.get(middle) != last:
            continue                                        # one of its symbols has grown since
        ends[first] = last
        del ends[middle]
        before[last] = first
        offer(first)
        if first > head:
            offer(before[first])
    starts = np.array(sorted(ends), np.int64)
    return starts, np.append(starts[1:], end)


def relax(chars: np.ndarray, heads: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all runs in order, and how many each run has."""
    table = occurrences(chars, pieces)
    lengths = ends - heads
    owner = np.repeat(np.arange(len(heads)), lengths)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + heads[owner]
    single = (lengths > 1) & (chars[np.minimum(heads + 1, len(chars) - 1)] == ord(SPACE))   # equal ranks merge one by one
    done_start, done_end, done_owner = [], [], []
    for run in np.flatnonzero(single & (lengths > LONG_SPACES)):
        starts, stops = relax_in_order(table, int(heads[run]), int(ends[run]), pieces)
        done_start.append(starts)
        done_end.append(stops)
        done_owner.append(np.full(len(starts), run))
        start, owner = start[owner != run], owner[owner != run]
    while len(start):
        end = np.append(start[1:], 0)
        last = np.append(owner[1:] != owner[:-1], True)
        end[last] = ends[owner[last]]
        width = np.append(end[1:], 0) - start
        rank = np.full(len(start), _NEVER)
        fits = np.flatnonzero(~last & (width <= pieces.longest))
        found = table[start[fits], width[fits] - 1]
        rank[fits[found >= 0]] = pieces.rank[found[found >= 0]]
        first = np.flatnonzero(np.append(True, last[:-1]))
        sizes = np.diff(np.append(first, len(start)))
        best = np.repeat(np.minimum.reduceat(rank, first), sizes)
        finished = best == _NEVER
        done_start.append(start[finished])
        done_end.append(end[finished])
        done_owner.append(owner[finished])
        merge = np.flatnonzero((rank == best) & ~finished)
        fresh = np.append(True, np.diff(merge) > 1) if len(merge) else np.zeros(0, bool)
        run_head = merge[np.maximum.accumulate(np.where(fresh, np.arange(len(merge)), 0))] if len(merge) else merge
        new_owner = np.append(True, owner[merge[1:]] != owner[merge[:-1]]) if len(merge) else fresh
        merge = merge[np.where(single[owner[merge]], new_owner, (merge - run_head) % 2 == 0)]
        stays = ~finished
        stays[merge + 1] = False
        start, owner = start[stays], owner[stays]
    start, end, owner = map(np.concatenate, (done_start, done_end, done_owner))
    order = np.argsort(start, kind="stable")
    start, end, owner = start[order], end[order], owner[order]
    tokens = table[start, end - start - 1]
    unknown = np.flatnonzero(tokens < 0)                    # single characters, written as their bytes
    if not len(unknown):
        return tokens, np.bincount(owner, minlength=len(heads))
    spelled = [pieces.bytes[list(chr(chars[start[i]]).encode("utf-8", "surrogatepass"))] for i in unknown]
    sizes = np.ones(len(tokens), np.int64)
    sizes[unknown] = [len(x) for x in spelled]
    out = np.repeat(tokens, sizes)
    out[np.repeat(tokens < 0, sizes)] = np.concatenate(spelled)
    return out, np.bincount(np.repeat(owner, sizes), minlength=len(heads))


class Runs(dict):
    """Numbers for runs, given as they are first looked up; ``fresh`` has those not yet encoded."""

    def __init__(self) -> None:
        self.fresh: list[str] = []

    def __missing__(self, run: str) -> int:
        number = self[run] = len(self)
        self.fresh.append(run)
        return number


class Encoder:
    """Encodes groups of texts and keeps the tokens of runs it has seen."""

    def __init__(self, model: bytes):
        self.pieces, self.split = Pieces(model), re.compile(f"{SPACE}+[^{SPACE}]*")
        self.border = re.compile(f"(?<=[^{SPACE}]){SPACE}")
        self.forget()

    def forget(self) -> None:
        self.known, self.known_chars = Runs(), 0
        self.tokens, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def learn(self) -> None:
        """Encode the fresh runs, as many at a time as one lattice holds."""
        tokens, counts, group, size = [self.tokens], [self.counts], [], 0
        for run in [*self.known.fresh, None]:
            if group and (run is None or size + len(run) > LATTICE_CHARS):
                lengths = np.array([len(x) for x in group], np.int64)
                chars = np.frombuffer("\0".join([*group, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
                ends = np.cumsum(lengths + 1) - 1
                chars[ends] = _GAP
                found, each = relax(chars, ends - lengths, ends, self.pieces)
                tokens.append(found)
                counts.append(each.astype(np.int32))
                self.known_chars += size
                group, size = [], 0
            if run is not None:
                group.append(run)
                size += len(run) + 1
        self.known.fresh.clear()
        self.tokens, self.counts = np.concatenate(tokens), np.concatenate(counts)

    def runs(self, text: str) -> np.ndarray:
        """Numbers of the runs of a text, looked up part by part."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        parts, begin = [np.zeros(0, np.int32)], 0
        while begin < len(marked):
            border = self.border.search(marked, begin + PART_CHARS)
            end = border.start() if border else len(marked)
            found = self.split.findall(marked, begin, end)
            parts.append(np.fromiter(map(self.known.__getitem__, found), np.int32, len(found)))
            begin = end
        return np.concatenate(parts)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED or self.known_chars > REMEMBERED_CHARS:
            self.forget()
        runs = [self.runs(text) for text in texts]
        self.learn()
        starts = np.cumsum(self.counts) - self.counts
        return [self.tokens_of(which, starts) for which in runs]

    def tokens_of(self, runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        parts = [np.zeros(0, np.int32)]
        for begin in range(0, len(runs), PART_CHARS):
            which = runs[begin:begin + PART_CHARS]
            sizes = self.counts[which]
            shift = np.cumsum(sizes) - sizes
            parts.append(self.tokens[np.arange(sizes.sum()) + np.repeat(starts[which] - shift, sizes)])
        return np.concatenate(parts)


def decode(tokens: np.ndarray, decoded: list[bytes]) -> str:
    """The text of some tokens, without the space that encoding puts first."""
    parts = (b"".join(map(decoded.__getitem__, tokens[i:i + PART_CHARS].tolist())) for i in range(0, len(tokens), PART_CHARS))
    return b"".join(parts).removeprefix(b" ").decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", carry: list[str] | None = None,
                 name: str = "encoded") -> DataFrame:
    """Add a struct ``name`` with the tokens of each text and whether decoding restores it.

    Tokens equal those of the sentencepiece library for BPE models that keep
    white space as it is.  NULL and empty texts have no tokens and are restored
    (as the empty text).  Only texts that hold the space mark itself are not
    restored: it comes back as a space.  ``docs`` may be empty, repeat rows or
    have further columns.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    state: list[Encoder] = []

    def work(texts: pa.Array) -> list:
        if not state:
            state.append(Encoder(model.value))
        encoder, tokens, restored, group, size = state[0], [], [], [], 0

        def flush() -> None:
            for value, found in zip(group, encoder.encode(group)):
                tokens.append(found)
                restored.append(decode(found, encoder.pieces.decoded) == value)
            group.clear()

        for value in texts:
            group.append(value.as_py() or "")
            size += len(group[-1])
            if size > GROUP_CHARS:
                flush()
                size = 0
        flush()
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in tokens])]).astype(np.int32)
        flat = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32())), pa.array(restored, pa.bool_())]

    fields = T.StructType([T.StructField("tokens", T.ArrayType(T.IntegerType())),
                           T.StructField("restored", T.BooleanType())])
    return annotate(docs, text, carry, name, fields, work)


def decode_tokens(docs: DataFrame, model_file: str, tokens: str = "tokens", carry: list[str] | None = None,
                  name: str = "decoded") -> DataFrame:
    """Add a struct ``name`` whose field text holds the text of a column of tokens; NULL gives an empty text."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    state: list[Pieces] = []

    def work(lists: pa.Array) -> list:
        if not state:
            state.append(Pieces(model.value))
        return [pa.array([decode(np.array(x.as_py() or [], int), state[0].decoded) for x in lists], pa.string())]

    return annotate(docs, tokens, carry, name, T.StructType([T.StructField("text", T.StringType())]), work, None)


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece BPE vocabulary, and whether they give the text back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, folder, "documents"), path, carry=["doc_id"])
    return encoded.select("doc_id", F.size("encoded.tokens").cast("long").alias("n_tokens"), "encoded.*")
