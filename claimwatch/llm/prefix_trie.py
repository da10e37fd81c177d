"""Trie of conversation prefixes: how many conversations share each opening, and what that saves.

Every distinct sequence of first turns is a node. In the order of their turns, all
conversations below a node are neighbours, so the trie is built from sorted shards:

1. A conversation becomes its path, a digest for each turn, and the paths are cut into
   ranges by splitters taken from a sample.
2. Only a node on the way to a splitter can have conversations in several shards. These
   nodes are the skeleton, a small trie that every task receives.
3. Each shard finishes all other nodes by itself. For the skeleton's it returns partial
   counts, which are added up across shards and then along the skeleton.
"""

from __future__ import annotations

import hashlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.llm.workspace import Workspace

# A turn's place in a path: a digest of 16 bytes, then the size of its text in 4.
DIGEST_BYTES, TURN_BYTES = 16, 20
# Conversations in a shard, until there are MOST_SHARDS. Then the shards grow.
SHARD_CONVERSATIONS = 2_000
MOST_SHARDS = 10_000
# Splitters are chosen from about this many paths for each shard. Longer paths are never
# splitters, so the skeleton has at most MOST_SHARDS * SPLITTER_TURNS nodes.
SAMPLED_PATHS = 8
SPLITTER_TURNS = 200
# Ids of conversations that end at a skeleton node, in one row.
ENDS_IN_ROW = 1_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# In a shard's output, the numbers of a skeleton node and of a parent in the skeleton, and
# the ids that end at a skeleton node, in the order of shard and part.
SHARD_NODE = f"{NODE}, node long, parent long, ends string, shard long, part long"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: the digests and text sizes of each conversation's turns, in their order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    size = F.lpad(F.hex(F.octet_length(text)), 8, "0")
    steps = turns.select("conv_id", F.struct("turn", F.concat(said, size).alias("step")).alias("said"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return steps.where("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("said"))["step"], "")).alias("path"))


class Skeleton:
    """The trie of the splitters' paths. Node 0 is the root; parents come before their children."""

    def __init__(self, splitters: list[tuple[bytes, int]]) -> None:
        self.splitters = splitters
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth, self.size = [-1], [0], [0]
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), TURN_BYTES):
                step = path[at:at + TURN_BYTES]
                if (node, step) not in self.child:
                    self.child[node, step] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                    self.size.append(int.from_bytes(step[DIGEST_BYTES:]))
                node = self.child[node, step]

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


class Shard:
    """The nodes of one shard, from its conversations in the order of path and id."""

    def __init__(self, skeleton: Skeleton, number: int) -> None:
        self.skeleton, self.number = skeleton, number
        self.parent, self.depth, self.size, self.node = (array("q", [start]) for start in (-1, 0, 0, 0))
        self.low, self.convs = array("q", [2**63 - 1]), array("q", [0])
        self.open, self.path = [0], b""
        # Ids that end at the current node and are not stored yet, and the digest of those that are.
        self.ending, self.digest, self.begun = None, None, False
        self.digests: dict[int, str] = {}
        self.ends: list[tuple[int, str]] = []

    def add(self, conv_id: int, path: bytes) -> None:
        if path != self.path or self.ending is None:
            self._close_ends()
            shared = 0
            while shared < min(len(path), len(self.path)) and (
                    path[shared:shared + TURN_BYTES] == self.path[shared:shared + TURN_BYTES]):
                shared += TURN_BYTES
            del self.open[shared // TURN_BYTES + 1:]
            for at in range(shared, len(path), TURN_BYTES):
                self._begin(path[at:at + TURN_BYTES])
            self.path, self.ending = path, []
        end = self.open[-1]
        self.convs[end] += 1
        self.low[end] = min(self.low[end], conv_id)
        self.ending.append(str(conv_id))
        if len(self.ending) == ENDS_IN_ROW:
            self._keep_ends()

    def _begin(self, step: bytes) -> None:
        above = self.open[-1]
        self.open.append(len(self.parent))
        self.parent.append(above)
        self.depth.append(self.depth[above] + 1)
        self.size.append(int.from_bytes(step[DIGEST_BYTES:]))
        self.node.append(self.skeleton.child.get((self.node[above], step), -1))
        self.low.append(2**63 - 1)
        self.convs.append(0)

    def _keep_ends(self) -> None:
        """Store ids that end at the current node: as text for the skeleton, else in its digest."""
        end, ids = self.open[-1], ",".join(self.ending)
        if self.node[end] >= 0:
            self.ends.append((self.node[end], ids))
        else:
            self.digest = self.digest or hashlib.sha256()
            self.digest.update(("," * self.begun + ids).encode())
        self.begun, self.ending = True, []

    def _close_ends(self) -> None:
        if self.ending:
            self._keep_ends()
        if self.digest:
            self.digests[self.open[-1]] = self.digest.hexdigest()
        self.digest, self.begun = None, False

    def rows(self) -> Iterator[tuple]:
        """The finished nodes and, for the skeleton's, partial counts."""
        self._close_ends()
        count = len(self.parent)
        children, leaves, saved = (array("q", bytes(8 * count)) for _ in range(3))
        # Children come after their parents.
        for at in range(count - 1, -1, -1):
            if self.node[at] < 0:
                leaves[at] = leaves[at] or 1
                saved[at] += (self.convs[at] - 1) * self.size[at]
            if at:
                above = self.parent[at]
                children[above] += self.node[at] < 0
                leaves[above] += leaves[at]
                saved[above] += saved[at]
                self.convs[above] += self.convs[at]
                self.low[above] = min(self.low[above], self.low[at])
        nobody = hashlib.sha256().hexdigest()
        for at in range(count):
            above, own = self.parent[at], self.node[at] >= 0
            outside = not own and self.node[above] >= 0
            yield (self.low[at], self.depth[at], None if own or outside else self.low[above], self.convs[at],
                   children[at], leaves[at], saved[at], None if own else self.digests.get(at, nobody),
                   self.node[at] if own else None, self.node[above] if outside else None, None, self.number, -1)
        for part, (node, ids) in enumerate(self.ends):
            yield (None,) * 8 + (node, None, ids, self.number, part)


def _splitters(paths: DataFrame, shard_conversations: int) -> list[tuple[bytes, int]]:
    """Paths that cut the conversations into ranges of about equal size."""
    count = paths.count()
    shards = min(-(-count // shard_conversations), MOST_SHARDS)
    if shards < 2:
        return []
    share = min(SAMPLED_PATHS * shards / count, 1)
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < int(share * (1 << 30))).where(
        F.octet_length("path") <= SPLITTER_TURNS * TURN_BYTES).select("path", "conv_id").collect()
    found = sorted((bytes(row.path), row.conv_id) for row in sample)
    return sorted({found[at * len(found) // shards] for at in range(1, shards)}) if found else []


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _shard_nodes(paths: DataFrame, splitters: list[tuple[bytes, int]]) -> DataFrame:
    shared = paths.sparkSession.sparkContext.broadcast(splitters)
    schema = _schema(SHARD_NODE)
    loaded: list[Skeleton] = []

    def skeleton() -> Skeleton:
        if not loaded:
            loaded.append(Skeleton(shared.value))
        return loaded[0]

    @F.arrow_udf("long")
    def shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array(map(skeleton().shard, path.to_pylist(), conv_id.to_pylist()), pa.int64())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for batch in batches:
            for number, path, conv_id in zip(*(batch[c].to_pylist() for c in ("shard", "path", "conv_id")), strict=True):
                if current is None or number != current.number:
                    if current:
                        yield from current.rows()
                    current = Shard(skeleton(), number)
                current.add(conv_id, path)
        if current:
            yield from current.rows()

    return (paths.withColumn("shard", shard("path", "conv_id")).repartition("shard")
            .sortWithinPartitions("shard", "path", "conv_id")
            .mapInArrow(lambda batches: _batches(rows(batches), schema), SHARD_NODE))


def _ends(parts: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of all ids that end at a node, read piece by piece."""
    ddl = "node long, ends_sha256 string"
    schema = _schema(ddl)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest = None, None
        for batch in batches:
            for node, ids in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if node != current:
                    if digest:
                        yield current, digest.hexdigest()
                    current, digest = node, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
        if digest:
            yield current, digest.hexdigest()

    return (parts.where("ends is not null").select("node", "shard", "part", "ends").repartition("node")
            .sortWithinPartitions("node", "shard", "part").select("node", "ends")
            .mapInArrow(lambda batches: _batches(rows(batches), schema), ddl))


def _skeleton_nodes(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's nodes with their number in front, from the partial counts of all shards."""
    sums = parts.groupBy("node").agg(F.min("conv_id").alias("low"), *[
        F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    found = {row.node: row for row in sums.join(_ends(parts), "node", "left").collect()}
    count = len(skeleton.parent) if found else 0
    children = [found[n].n_children for n in range(count)]
    for above in skeleton.parent[1:count]:
        children[above] += 1
    leaves = [found[n].n_leaves + (not children[n]) for n in range(count)]
    saved = [found[n].saved_tokens + (found[n].n_convs - 1) * skeleton.size[n] for n in range(count)]
    # What the shards counted already covers everything below a node except other skeleton nodes.
    own = [(int(not children[n]), (found[n].n_convs - 1) * skeleton.size[n]) for n in range(count)]
    for n in range(count - 1, 0, -1):
        above = skeleton.parent[n]
        own[above] = own[above][0] + own[n][0], own[above][1] + own[n][1]
        leaves[above] += own[n][0]
        saved[above] += own[n][1]
    nobody = hashlib.sha256().hexdigest()
    return [(n, found[n].low, skeleton.depth[n], found[skeleton.parent[n]].low if n else None, found[n].n_convs,
             children[n], leaves[n], saved[n], found[n].ends_sha256 or nobody) for n in range(count)]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    Takes ``conv_id, turn, role, text`` in any order; a null ``turn`` comes first, and a null
    role or text counts as empty. ``conversations`` may name further ``conv_id`` values
    that have no turns. The conversations that begin with the sequence are its members:

    * ``conv_id`` is the smallest member, ``depth`` the number of turns, ``n_convs`` counts
      the members, and ``parent_conv_id`` is the smallest member of the sequence that is
      one turn shorter (null for the empty one).
    * ``n_children`` counts the sequences one turn longer, ``n_leaves`` those below with no
      longer one, itself if it has none.
    * ``saved_tokens`` is what storing shared turns once would save, in bytes of text:
      over the node and all below, ``n_convs - 1`` times the size of the last text.
    * ``ends_sha256`` is the digest of the members without further turns: their ids in
      ascending order, joined by commas.

    Rows that repeat are turns of their own; turns of one number follow each other in an
    order that depends on their content only. Rows with a null ``conv_id`` are left out,
    other columns ignored. Without conversations there are no rows. A conversation's
    digests, 20 bytes a turn, lie in one row.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    paths = work.save(conversation_paths(turns, conversations), "paths")
    splitters = _splitters(paths, shard_conversations)
    nodes = work.save(_shard_nodes(paths, splitters), "nodes")
    columns = [field.split()[0] for field in NODE.split(", ")]
    skeleton = turns.sparkSession.createDataFrame(
        _skeleton_nodes(nodes.where("node is not null"), Skeleton(splitters)), f"node long, {NODE}")
    above = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    finished = nodes.where("node is null").join(F.broadcast(above), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(columns).unionByName(skeleton.select(columns))
