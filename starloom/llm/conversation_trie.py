"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns (role and text); the root has none.  Each
conversation becomes a path of turn digests, and paths are sorted, so conversations that
share an opening are neighbours.  Within a block of sorted paths, neighbours are edges
whose weight is the length of their common prefix.  Taken in descending order, every edge
joins two components, and every join makes a branching node; runs between branching nodes
are unrolled into single nodes.  Nodes on the first and the last path of a block may go on
in the next block: a block gives them back as partial sums, and one small step, whose size
follows the number of blocks, merges those sums into whole nodes.

Results for odd rows: NULL roles and texts count as empty; turns are ordered by number
(NULL first), then by role and text digest; rows without a conversation id are left out; a
repeated row is a further turn; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import Scratch, broadcast_small

BLOCK_TURNS = 1 << 19       # turns of the paths that a task joins at once (8 MB of digests)
PART_IDS = 2048             # conversation ids in a row, where those of a node are split
WORDS = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)

_NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long")
_BLOCK_SCHEMA = _NODE + ", ended array<long>, node binary, parent binary, turn_tokens long"
_FIELDS = [(name, pa.binary() if kind == "binary" else pa.list_(pa.int64()) if kind.startswith("array")
            else pa.int32() if kind == "int" else pa.int64())
           for name, kind in (field.split() for field in _BLOCK_SCHEMA.split(", "))]


@dataclass
class Trie:
    """The nodes, and where conversations end.

    ``nodes`` has a row per node: conv_id (its smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens and ``ended``, the ascending ids of the
    conversations that end there.  Where ``ended`` is NULL, they are in ``split_ends``, in
    parts of bounded length (conv_id, depth, ids), since any number may end at one node.
    """

    nodes: DataFrame
    split_ends: DataFrame


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its id, the digests of its turns in order, and their word counts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    found = (rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("t")).alias("t")))
    return found.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"))


def common_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of equal first turns of each path and the next one."""
    shorter = np.minimum(lengths[:-1], lengths[1:])
    begins = np.concatenate([[0], np.cumsum(shorter)])
    within = np.arange(begins[-1]) - np.repeat(begins[:-1], shorter)
    left, right = (turns[np.repeat(s, shorter) + within] for s in (starts[:-1], starts[1:]))
    differ = np.append(np.flatnonzero((left != right).any(axis=1)), begins[-1])
    return np.minimum(differ[np.searchsorted(differ, begins[:-1])], begins[1:]) - begins[:-1]


def opening_ids(turns: np.ndarray) -> list[bytes]:
    """An id for each opening of a path, the root first; equal openings have equal ids."""
    ids = [ROOT]
    for turn in turns:
        ids.append(hashlib.blake2b(ids[-1] + turn.tobytes(), digest_size=16).digest())
    return ids


class Block:
    """The trie of some neighbouring paths.

    A component is an interval of paths joined so far.  It is described at its first path
    by the depth of its node and the sums of what lies below; ``last`` gives its end, and
    ``first`` its beginning at its last path.
    """

    def __init__(self, conv_ids: np.ndarray, turns: np.ndarray, lengths: np.ndarray, words: np.ndarray):
        self.ids, self.count = conv_ids, len(conv_ids)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        self.starts = starts[:-1]
        self.words = np.concatenate([[0], np.cumsum(words)])
        self.shared = common_turns(turns, self.starts, lengths)
        self.ends = [opening_ids(turns[starts[i]:starts[i + 1]]) for i in (0, self.count - 1)]
        self.first = np.arange(self.count)
        self.last = np.arange(self.count)
        self.depth = lengths.copy()
        self.members = np.ones(self.count, np.int64)
        self.smallest = conv_ids.copy()
        self.children = np.zeros(self.count, np.int64)
        self.leaves = np.ones(self.count, np.int64)
        self.leaves[[0, -1]] = 0            # whether these are leaves is known once blocks are merged
        self.below = np.zeros(self.count, np.int64)
        self.ended = np.ones(self.count, np.int64)
        self.found: list[dict] = []

    def open(self, at: np.ndarray) -> np.ndarray:
        """Whether components may go on in another block."""
        return (at == 0) | (self.last[at] == self.count - 1)

    def words_between(self, at: np.ndarray, low: np.ndarray | int, high: np.ndarray) -> np.ndarray:
        """Words in the turns after ``low`` up to ``high`` of the paths ``at``."""
        return self.words[self.starts[at] + high] - self.words[self.starts[at] + low]

    def join(self, depth: int, edges: np.ndarray) -> None:
        """Join the components on both sides of ``edges``, whose paths share ``depth`` turns."""
        begins = np.concatenate([[True], self.last[edges[:-1] + 1] != edges[1:]])
        group = np.cumsum(begins) - 1
        heads = self.first[edges[begins]]
        parts = np.concatenate([heads, edges + 1])
        group = np.concatenate([np.arange(len(heads)), group])
        order = np.argsort(parts)
        parts, group = parts[order], group[order]
        tails = self.last[parts[np.append(np.flatnonzero(np.diff(group)), len(parts) - 1)]]

        child = self.depth[parts] > depth
        closed = child & ~self.open(parts)
        saved = self.below[parts] + (self.members[parts] - 1) * self.words_between(parts, depth, np.maximum(self.depth[parts], depth))
        at = np.flatnonzero(np.concatenate([[True], np.diff(group) > 0]))
        smallest = np.minimum.reduceat(self.smallest[parts], at)
        opened = (heads == 0) | (tails == self.count - 1)
        self.unroll(parts[child], depth, smallest[group[child]], opened[group[child]])

        members = np.add.reduceat(self.members[parts], at)
        ended = np.add.reduceat(np.where(child, 0, self.ended[parts]), at)
        children = np.add.reduceat(closed.astype(np.int64), at)
        leaves = np.add.reduceat(np.where(closed, self.leaves[parts], 0), at)
        below = np.add.reduceat(np.where(closed, saved, 0), at)
        self.depth[heads], self.members[heads], self.smallest[heads] = depth, members, smallest
        self.children[heads], self.below[heads], self.ended[heads] = children, below, ended
        self.leaves[heads] = np.where((children == 0) & ~opened, 1, leaves)
        self.last[heads], self.first[tails] = tails, heads

    def unroll(self, at: np.ndarray, above: int, parents: np.ndarray, parent_open: np.ndarray) -> None:
        """Give out the nodes of components ``at``, from their own depth up to just below ``above``."""
        if not len(at):
            return
        runs = self.depth[at] - above
        which = np.repeat(np.arange(len(at)), runs)
        depth = above + 1 + np.arange(len(which)) - np.repeat(np.cumsum(runs) - runs, runs)
        row, own = at[which], depth == self.depth[at][which]
        opened, top = self.open(at)[which], depth == above + 1
        saved = self.below[row] + np.where(
            opened, 0, (self.members[row] - 1) * self.words_between(row, depth - 1, self.depth[row]))
        self.found.append({
            "conv_id": self.smallest[row], "depth": depth, "n_convs": self.members[row],
            "parent_conv_id": np.where(top, parents[which], self.smallest[row]),
            "n_children": np.where(own, self.children[row], np.where(opened, 0, 1)),
            "n_leaves": np.where(own | ~opened, self.leaves[row], 0),
            "saved_tokens": np.where(own | ~opened, saved, 0),
            "turn_tokens": self.words_between(row, depth - 1, depth), "row": row,
            "ended": np.where(own, self.ended[row], 0), "open": opened,
            "parent_open": np.where(top, parent_open[which], opened)})

    def nodes(self) -> Iterator[pa.RecordBatch]:
        order = np.argsort(-self.shared, kind="stable")
        depths = self.shared[order]
        cuts = np.flatnonzero(np.diff(depths)) + 1
        for edges in np.split(order, cuts) if len(order) else []:
            self.join(int(self.shared[edges[0]]), edges)
        top = np.zeros(1, np.int64)
        if self.depth[0]:
            self.unroll(top, 0, self.smallest[:1], np.ones(1, bool))
            self.children[0] = self.leaves[0] = self.below[0] = self.ended[0] = self.depth[0] = 0
        self.found.append({
            "conv_id": self.smallest[:1], "depth": top, "n_convs": self.members[:1], "parent_conv_id": top,
            "n_children": self.children[:1], "n_leaves": self.leaves[:1], "saved_tokens": self.below[:1],
            "turn_tokens": top, "row": top, "ended": self.ended[:1], "open": np.ones(1, bool),
            "parent_open": np.zeros(1, bool)})
        for part in self.found:
            yield self.batch(part)
            yield from self.further_ends(part)

    def opening(self, row: int, depth: int) -> bytes:
        return self.ends[0 if row == 0 else 1][depth]

    def batch(self, part: dict) -> pa.RecordBatch:
        rows, depths, opened = part["row"], part["depth"], part["open"]
        node, parent = np.full(len(rows), None, object), np.full(len(rows), None, object)
        for i in np.flatnonzero(opened):
            node[i] = self.opening(rows[i], depths[i])
        for i in np.flatnonzero(part["parent_open"]):
            # The parent lies on the block's first path if its component begins there.
            parent[i] = self.opening_above(rows[i], depths[i] - 1)
        lengths = np.where(opened, np.minimum(part["ended"], PART_IDS), part["ended"])
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(rows, lengths) + np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        ended = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self.ids[at], pa.int64()))
        made = part | {"ended": ended, "node": node, "parent": parent}
        return pa.RecordBatch.from_arrays(
            [made[name] if name == "ended" else pa.array(made[name], kind) for name, kind in _FIELDS],
            [name for name, _ in _FIELDS])

    def opening_above(self, row: int, depth: int) -> bytes:
        """Id of the opening of ``depth`` turns of a path that shares it with an end of the block."""
        first = self.shared_with_first[row] >= depth
        return self.ends[0 if first else 1][depth]

    @property
    def shared_with_first(self) -> np.ndarray:
        if not hasattr(self, "_shared_with_first"):
            whole = np.iinfo(np.int64).max
            self._shared_with_first = np.minimum.accumulate(np.concatenate([[whole], self.shared]))
        return self._shared_with_first

    def further_ends(self, part: dict) -> Iterator[pa.RecordBatch]:
        """Ids beyond the first part, for nodes that may go on in another block."""
        for i in np.flatnonzero(part["open"] & (part["ended"] > PART_IDS)):
            row, node = part["row"][i], self.opening(part["row"][i], part["depth"][i])
            ids = self.ids[row + PART_IDS:row + part["ended"][i]]
            parts = [ids[k:k + PART_IDS] for k in range(0, len(ids), PART_IDS)]
            same = {"ended": parts, "node": [node] * len(parts)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(same.get(name, [None] * len(parts)), kind) for name, kind in _FIELDS],
                [name for name, _ in _FIELDS])


def block_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted paths, block by block."""
    held: list[pa.RecordBatch] = []
    turns = 0

    def finish() -> Iterator[pa.RecordBatch]:
        ids, paths, words = (pa.concat_arrays([batch.column(i) for batch in held]) for i in range(3))
        lengths = pc.binary_length(paths).to_numpy() // len(ROOT)
        turns = np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, 2)
        yield from Block(ids.to_numpy().copy(), turns, lengths.astype(np.int64),
                         words.flatten().to_numpy(zero_copy_only=False)).nodes()

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        turns += batch.num_rows + len(batch.column(2).flatten())
        if turns >= BLOCK_TURNS:
            yield from finish()
            held, turns = [], 0
    if held:
        yield from finish()


def merge_openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the sums of those that lie on ends of blocks, children before parents."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    column = {name: table[name].to_numpy() for name in table.column_names}
    place = {node: i for i, node in enumerate(column["node"])}
    parent = np.array([place.get(p, -1) for p in column["parent"]])
    depth, convs = column["depth"], column["n_convs"]
    children, leaves, saved = (column[c].copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    for level in range(int(depth.max()), -1, -1):
        at = np.flatnonzero(depth == level)
        leaves[at] = np.where(children[at] == 0, 1, leaves[at])
        saved[at] += (convs[at] - 1) * column["turn_tokens"][at]
        if level:
            for total, value in ((children, 1), (leaves, leaves[at]), (saved, saved[at])):
                np.add.at(total, parent[at], value)
    above = pa.array(np.where(parent < 0, 0, column["conv_id"][parent]), pa.int64(), mask=parent < 0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(column["conv_id"], pa.int64()), pa.array(depth, pa.int32()), above, pa.array(convs, pa.int64()),
         pa.array(children, pa.int64()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64()),
         table["node"].combine_chunks()],
        ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "node"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name conversations (conv_id) that count even without turns.
    """
    spark = turns.sparkSession
    paths = conversation_paths(turns, conversations)
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = Scratch(spark, "conversation-trie").store("nodes", ordered.mapInArrow(block_nodes, _BLOCK_SCHEMA))

    numbers = [c.split()[0] for c in _NODE.split(", ")]
    sums = (found.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("turn_tokens").alias("turn_tokens")))
    merged = broadcast_small(sums.repartition(1).mapInArrow(merge_openings, _NODE + ", node binary"))

    closed = found.where("node IS NULL")
    inner = closed.where("parent IS NULL").select(*numbers, "ended")
    upper = (closed.where("parent IS NOT NULL").drop("parent_conv_id", "node")
             .join(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
             .select(*numbers, "ended"))
    outer = merged.select(*numbers, F.lit(None).cast("array<long>").alias("ended"))
    ends = (found.where("node IS NOT NULL AND size(ended) > 0").select("node", F.col("ended").alias("ids"))
            .join(merged.select("node", "conv_id", "depth"), "node").select("conv_id", "depth", "ids"))
    return Trie(inner.unionByName(upper).unionByName(outer), ends)


def digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node, whose sorted parts follow each other."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("sha256", pa.string())])
    current, state = None, None
    for batch in batches:
        done = []
        for conv_id, depth, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (conv_id, depth) != current:
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (conv_id, depth), hashlib.sha256()
            else:
                state.update(b",")
            state.update(text.encode())
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*done))), schema)
    if current:
        yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip((*current, state.hexdigest())))), schema)


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes, with a digest of the ids of the conversations that end at each."""
    trie = build_trie(turns, conversations)
    text = F.array_join(F.col("ids").cast("array<string>"), ",")
    parts = (trie.split_ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ids")[0])
             .select("conv_id", "depth", text.alias("text")))
    split = broadcast_small(parts.mapInArrow(digest_parts, "conv_id long, depth int, sha256 string"))
    columns = [c for c in trie.nodes.columns if c != "ended"]
    whole = trie.nodes.where("ended IS NOT NULL").select(
        *columns, F.sha2(F.array_join(F.col("ended").cast("array<string>"), ",").cast("binary"), 256).alias("ends_sha256"))
    none = hashlib.sha256().hexdigest()
    rest = (trie.nodes.where("ended IS NULL").select(*columns).join(split, ["conv_id", "depth"], "left")
            .select(*columns, F.coalesce("sha256", F.lit(none)).alias("ends_sha256")))
    return whole.unionByName(rest).withColumn("depth", F.col("depth").cast("long"))
