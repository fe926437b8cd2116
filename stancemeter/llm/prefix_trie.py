"""The trie of conversations that begin alike: what caching or sharing each common opening saves.

A conversation becomes a path, a string of fixed-width turn digests.  Sorted
paths put conversations with a common opening next to each other, and the
number of turns that two neighbours share is an edge between them.  Edges are taken
from the deepest up: each joins two components of a union-find structure, and
the node at the edge's depth branches there.

The sorted paths are cut into partitions.  What lies inside a partition is
finished there.  Only nodes on the paths at its two edges can go on in a
neighbour; they are contracted to sums and merged with those of the
neighbouring partitions, level by level, until one forest is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancemeter.llm.tables import stored

STEP = 20  # bytes of a turn in a path: 16 of digest, 4 for the size of its text
PARTITION_BYTES = 4 << 20  # paths that one task builds a forest from, about
FAN_IN = 32  # neighbouring forests merged at a time
IDS_AT_ONCE = 500  # conversation ids joined into one text before they are hashed

PATHS = "path binary, first long, convs long, ids string"
ENDS = "path binary, first long, convs long, ends_sha256 string"
NODES = """part int, path binary, node_key binary, parent_key binary, conv_id long, depth int, parent_conv_id long,
n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"""
NO_ENDS = hashlib.sha256(b"").hexdigest()


@dataclass(slots=True)
class Node:
    """A prefix of ``path``, with the sums of what is known to lie below it."""

    path: bytes
    depth: int
    convs: int = 0
    first: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None  # hash of the conversations that end here
    above: Node | None = None
    closed: bool = False

    def key(self) -> bytes:
        return hashlib.blake2b(self.path[:self.depth * STEP], digest_size=16).digest()

    def take(self, other: Node, children: int) -> None:
        """Add the sums of a node below, or of another part of this one."""
        self.convs += other.convs
        self.first = other.first if self.first is None else min(self.first, other.first)
        self.children += children
        self.leaves += other.leaves
        self.saved += other.saved


def _shared_turns(a: Node, b: Node) -> int:
    """Turns that two paths have in common from the start."""
    most = min(a.depth, b.depth)
    if a.path[:most * STEP] == b.path[:most * STEP]:
        return most
    low = 0
    while a.path[low:low + STEP] == b.path[low:low + STEP]:
        low += STEP
    return low // STEP


class Forest:
    """The tries of sorted nodes, no two alike; ``whole`` says that there are no neighbours to go on in."""

    def __init__(self, nodes: list[Node], whole: bool):
        self.whole = whole
        self.done: list[Node] = []
        self.open: list[Node] = []
        self.tops = list(nodes)  # per component, at its first member
        self.parents = list(range(len(nodes)))
        self.ends = list(range(len(nodes)))  # last member of a component
        shared = [_shared_turns(a, b) for a, b in zip(nodes, nodes[1:])]
        # The first path, past the shorter nodes that are parts of it.
        self.left = next((i for i, n in enumerate(shared) if n < nodes[i].depth), len(shared))
        for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
            a, b = self._find(i), self._find(i + 1)
            self._lift(a, shared[i])
            self._lift(b, shared[i] + 1)
            self._close(b, self.tops[a])
            self.parents[b], self.ends[a] = a, self.ends[b]
        if nodes:
            self._lift(0, 0)
            self._close(0, None)

    def _find(self, i: int) -> int:
        while self.parents[i] != i:
            self.parents[i] = i = self.parents[self.parents[i]]
        return i

    def _lift(self, component: int, depth: int) -> None:
        """Go up from a component's top to the node at ``depth``."""
        while self.tops[component].depth > depth:
            top = self.tops[component]
            above = Node(top.path, top.depth - 1)
            self._close(component, above)
            self.tops[component] = above

    def _close(self, component: int, above: Node | None) -> None:
        """A component's top has all that this forest knows of it: finish it, or keep its sums for the neighbours."""
        top = self.tops[component]
        top.above = above
        at_edge = component <= self.left <= self.ends[component] or self.ends[component] == len(self.tops) - 1
        if at_edge and not self.whole:
            if top.convs:
                self.open.append(top)
            return
        top.closed = True
        size = int.from_bytes(top.path[top.depth * STEP - 4:top.depth * STEP]) if top.depth else 0
        top.saved += (top.convs - 1) * size
        top.leaves = top.leaves or 1
        if above:
            above.take(top, children=1)
        self.done.append(top)

    def rows(self, part: int, keyed: bool) -> pd.DataFrame:
        """Finished nodes, and open ones, which alone have a path.

        A node above that is still open is named by its key; ``keyed`` gives
        finished nodes theirs, so that those below can be matched with them.
        """
        found = []
        for n in self.done:
            above = n.above and (None if n.above.closed else n.above.key())
            above_id = n.above.first if n.above and n.above.closed else None
            found.append((
                part, None, n.key() if keyed else None, above, n.first, n.depth, above_id,
                n.convs, n.children, n.leaves, n.saved, n.ends or NO_ENDS,
            ))
        for n in self.open:
            path = n.path[:n.depth * STEP]
            found.append((part, path, None, None, n.first, n.depth, None, n.convs, n.children, n.leaves, n.saved, n.ends))
        return pd.DataFrame(found, columns=range(12), dtype=object)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id and path; only digests and sizes of the turns are shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    step = F.upper(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    steps = turns.select("conv_id", F.struct("turn", step.alias("step")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    own = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return own.select("conv_id", F.unhex(F.array_join("steps.step", "")).alias("path"))


def _join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ids of conversations with the same path, some hundred in one text."""
    for rows in batches:
        found = []
        for path, group in groupby(zip(rows["path"], rows["conv_id"]), key=lambda row: row[0]):
            ids = [i for _, i in group]
            for start in range(0, len(ids), IDS_AT_ONCE):
                some = ids[start:start + IDS_AT_ONCE]
                found.append((path, some[0], len(some), ",".join(map(str, some))))
        yield pd.DataFrame(found, columns=range(4))


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path from its texts of ids, which come in order and are hashed as they come."""
    path, first, convs, digest = None, 0, 0, hashlib.sha256()
    for rows in batches:
        found = []
        for new, start, count, ids in zip(rows["path"], rows["first"], rows["convs"], rows["ids"]):
            if new == path:
                digest.update(b",")
            else:
                if path is not None:
                    found.append((path, first, convs, digest.hexdigest()))
                path, first, convs, digest = new, start, 0, hashlib.sha256()
            convs += count
            digest.update(ids.encode())
        yield pd.DataFrame(found, columns=range(4))
    if path is not None:
        yield pd.DataFrame([(path, first, convs, digest.hexdigest())], columns=range(4))


def _plant(whole: bool):
    """The forest of one partition of sorted paths."""

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes = [
            Node(path, len(path) // STEP, convs, first, ends=ends)
            for rows in batches
            for path, first, convs, ends in zip(rows["path"], rows["first"], rows["convs"], rows["ends_sha256"])
        ]
        yield Forest(nodes, whole).rows(TaskContext.get().partitionId(), keyed=False)

    return plant


def _graft(whole: bool):
    """One forest from the open nodes of neighbouring ones."""

    def graft(rows: pd.DataFrame) -> pd.DataFrame:
        nodes: list[Node] = []
        for row in rows.sort_values("path").itertuples():
            part = Node(row.path, row.depth, row.n_convs, row.conv_id, row.n_children, row.n_leaves, row.saved_tokens, row.ends_sha256)
            if nodes and nodes[-1].path == part.path:
                nodes[-1].take(part, part.children)
                nodes[-1].ends = nodes[-1].ends or part.ends
            else:
                nodes.append(part)
        return Forest(nodes, whole).rows(int(rows["part"].iloc[0]) // FAN_IN, keyed=True)

    return graft


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening, the first turns of some conversation, however many have it.

    ``turns`` has conv_id, turn, role and text.  Turns go in ascending order,
    those without a number first; turns of one number go by their content.
    Missing roles and texts count as empty, rows without a conv_id are left out,
    repeated rows are turns of their own, and other columns are not read.
    Conversations that ``conversations`` (conv_id) lists count even if they have
    no turns.  Without any conversation there is no row.

    The root, of depth 0, has no text; a node of depth d stands for d turns.
    conv_id is its smallest conversation, parent_conv_id that of the node
    above, n_convs the number of its conversations, n_children of the nodes right
    below it, and n_leaves of those without children in its subtree, itself
    included.  saved_tokens adds up, over its subtree, the bytes of a node's last text times
    the conversations beyond the first.  ends_sha256 is a hash of the ids, ascending
    and joined by commas, of the conversations that end there.

    A conversation's path takes 20 bytes per turn and is kept in one row.
    """
    paths = stored(_paths(turns, conversations), "paths")
    size = paths.agg(F.sum(F.octet_length("path") + STEP)).first()[0] or 0
    count = size // PARTITION_BYTES + 1
    texts = paths.repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id").mapInPandas(_join_ids, PATHS)
    # Copies of one conversation are few rows by now.
    ends = stored(texts.repartition("path").sortWithinPartitions("path", "first").mapInPandas(_hash_ids, ENDS), "ends")
    ordered = ends.repartitionByRange(count, "path").sortWithinPartitions("path")
    nodes = stored(ordered.mapInPandas(_plant(whole=False), NODES), "nodes")
    parts, done = (nodes.agg(F.max("part")).first()[0] or 0) + 1, nodes.where("path is null")
    while parts:
        parts = 0 if parts <= FAN_IN else -(-parts // FAN_IN)
        group = F.floor(F.col("part") / FAN_IN)
        nodes = stored(nodes.where("path is not null").groupBy(group).applyInPandas(_graft(whole=not parts), NODES), "nodes")
        done = done.union(nodes.where("path is null"))
    columns = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = done.where("parent_key is null").select("conv_id", "depth", "parent_conv_id", *columns)
    above = done.where("node_key is not null").select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("above"))
    late = done.where("parent_key is not null").join(above, "parent_key")
    return found.union(late.select("conv_id", "depth", F.col("above").alias("parent_conv_id"), *columns))
