"""The trie of conversation prefixes, and what sharing them would save.

A node is a distinct sequence of first turns.  It is known by a digest of 128
bits, which every conversation builds turn by turn; a further check value
tells whether two sequences ever met in one digest.

Counts of members are plain aggregates.  Sums over subtrees are not, so each
conversation carries its path to a task.  A task gives the distinct prefixes
of its block of paths places in a table through a minimal perfect hash,
scatters each node's own figures into flat arrays and adds them up along the
parents' places, the deepest level first.  Figures of a node enter on one
path only, that of its smallest member, so partial sums of all blocks add up.
A first turn that very many share therefore costs one row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.words import mix

#: Rows of paths that a task works on at a time.
BLOCK_ROWS = 1 << 20
#: At most this many parents are sent to all tasks; each holds a larger part of all nodes than one in this number.
HOT_PARENTS = 4096
NODE = ["_a", "_b"]
PARENT = ["_parent_a", "_parent_b"]


class PerfectTable:
    """Places 0 to n - 1 for n distinct 128-bit keys, found without search.

    On each level the keys that land alone keep their place, and the others
    go on to the next, smaller one.  Keys are stored at their places, so a
    key that is not in the table is told from those that are.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        placed, left = 0, np.arange(len(a))
        while len(left):
            at = self._hash(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left))[at] == 1
            level = np.full(2 * len(left), -1, dtype=np.int64)
            place = placed + np.arange(int(alone.sum()))
            level[at[alone]] = place
            self.a[place], self.b[place] = a[left[alone]], b[left[alone]]
            self.levels.append(level)
            placed, left = placed + len(place), left[~alone]

    @staticmethod
    def _hash(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level * 0x9E3779B97F4A7C15) & ((1 << 64) - 1))
        return (mix(a ^ salt ^ mix(b + salt)) % np.uint64(size)).astype(np.int64)

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place of each key; KeyError if one has none."""
        place = np.full(len(a), -1, dtype=np.int64)
        left = np.arange(len(a))
        for number, level in enumerate(self.levels):
            place[left] = level[self._hash(a[left], b[left], number, len(level))]
            left = left[place[left] < 0]
        if len(left) or (self.a[place] != a).any() or (self.b[place] != b).any():
            raise KeyError("unknown key")
        return place


def subtree_sums(a: np.ndarray, b: np.ndarray, depth: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, ...]:
    """(a, b, sums) of all distinct nodes on some paths.

    Rows are nodes of whole paths, each from depth 1 on; a node's figures
    stand in one of its rows, the others hold zeros.  The first column of
    figures is summed over children only, the rest over whole subtrees.
    """
    order = np.lexsort((b, a))
    new = np.append(True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1]))
    table = PerfectTable(a[order][new], b[order][new])
    place = table.places(a, b)
    size = len(table.a)
    parent, level = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int64)
    level[place] = depth
    below = np.flatnonzero(depth > 1)
    parent[place[below]] = place[below - 1]
    sums = np.zeros((size, figures.shape[1]), dtype=np.int64)
    for column in range(1, figures.shape[1]):
        np.add.at(sums[:, column], place, figures[:, column])
    np.add.at(sums[:, 0], place[below - 1], figures[below, 0])
    deepest_first = np.argsort(-level, kind="stable")
    ends = np.flatnonzero(np.diff(level[deepest_first])) + 1
    for nodes in np.split(deepest_first, ends):
        if level[nodes[0]] > 1:
            np.add.at(sums[:, 1:], parent[nodes], sums[nodes, 1:])
    return table.a, table.b, sums


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums of each block of paths, which come in order of conversation and depth."""
    names = ["_a", "_b", "n_children", "n_leaves", "saved_tokens"]

    def summed(block: pa.Table) -> pa.RecordBatch:
        column = lambda name: block[name].to_numpy()
        a, b, sums = subtree_sums(column("_a").view(np.uint64), column("_b").view(np.uint64), column("_depth"),
                                  np.stack([column(name) for name in names[2:]], axis=1))
        some = sums.any(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (a.view(np.int64), b.view(np.int64), *sums.T)], names)

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if rows >= BLOCK_ROWS:
            # A block ends where a path begins.
            first = np.flatnonzero(batch.column("_depth").to_numpy() == 1)
            if len(first):
                yield summed(pa.Table.from_batches([*held, batch.slice(0, int(first[0]))]))
                held, rows, batch = [], 0, batch.slice(int(first[0]))
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield summed(pa.Table.from_batches(held))


def conversation_paths(turns: DataFrame, conv_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """One row per turn: its conversation, depth, the digests of its prefix and of the one before.

    Turns are ordered by `order_col`, null first; turns equal there by role
    and text.  Texts are hashed before rows are sorted, so none is shuffled.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    slim = turns.select(F.col(conv_col).alias("_conv"), F.col(order_col).alias("_order"), role.alias("_role"),
                        F.xxhash64(F.lit(1), role, text).alias("_x"), F.xxhash64(F.lit(2), role, text).alias("_y"),
                        F.length(text).cast("bigint").alias("_chars"))
    own = Window.partitionBy("_conv")
    ordered = own.orderBy(F.col("_order").asc_nulls_first(), "_role", "_x", "_y")
    numbered = (slim.withColumn("_depth", F.row_number().over(ordered).cast("bigint"))
                .withColumn("_turns", F.count(F.lit(1)).over(own)))
    # A prefix's digest combines hashes of its turns with their numbers.
    step = lambda salt: F.xxhash64(F.lit(salt), "_depth", "_x", "_y")
    so_far = own.orderBy("_depth").rowsBetween(Window.unboundedPreceding, 0)
    digest = lambda salt: F.bit_xor(step(salt)).over(so_far)
    return (numbered.select("_conv", "_depth", "_turns", "_chars", digest(3).alias("_a"), digest(4).alias("_b"),
                            digest(5).alias("_check"), step(3).alias("_step_a"), step(4).alias("_step_b"))
            .withColumn("_parent_a", F.col("_a").bitwiseXOR(F.col("_step_a")))
            .withColumn("_parent_b", F.col("_b").bitwiseXOR(F.col("_step_b"))).drop("_step_a", "_step_b"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the smallest member of each node's parent; null below the root.

    The few parents with very many children go to all tasks, so no key of
    the other join holds more than a small part of all nodes.
    """
    total = nodes.count()
    many = F.col("n_children") * HOT_PARENTS > total
    named = lambda part: part.select(*(F.col(n).alias(p) for n, p in zip(NODE, PARENT)), F.col("conv_id").alias("parent_conv_id"))
    hot, cold = F.broadcast(named(nodes.where(many))), named(nodes.where(~many))
    deep = nodes.where(F.col("depth") > 1)
    return (deep.join(hot, PARENT)
            .unionByName(deep.join(hot.select(*PARENT), PARENT, "left_anti").join(cold, PARENT))
            .unionByName(nodes.where(F.col("depth") == 1).withColumn("parent_conv_id", F.lit(None).cast("bigint"))))


def prefix_trie(paths: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of some `conversation_paths`, the root included.

    Returns the node's digest (_a, _b; zeros for the root), conv_id (smallest
    member), depth, parent_conv_id, n_convs, n_children, n_leaves and
    saved_tokens: for each node of the subtree, its members but one times the
    characters of its last text.

    `conversations` (with `conv_id`) adds those without turns to the root's
    members.  No conversations give no nodes.  Conversation ids are whole
    numbers and not null.
    """
    members = paths.groupBy(*NODE).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("_conv").alias("conv_id"), F.min("_depth").alias("depth"),
        F.min("_chars").alias("_chars"), F.max("_turns").alias("_deepest"),
        *(F.min(c).alias(c) for c in PARENT), (F.min("_check") == F.max("_check")).alias("_one"))
    whole = F.when(F.col("_one"), F.col("n_convs")).otherwise(F.raise_error(F.lit("two prefixes share a digest")))
    nodes = members.withColumn("n_convs", whole.cast("bigint")).drop("_one").checkpoint()
    own = nodes.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), F.lit(1).alias("n_children"),
                       (F.col("_deepest") == F.col("depth")).cast("bigint").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("_chars")).alias("saved_tokens"))
    figures = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    # Whoever is the smallest member of a node also is that of all nodes further down its path.
    carried = (paths.select("_conv", "_depth", *NODE).join(own.select("_conv").distinct(), "_conv", "left_semi")
               .join(own, ["_conv", "_depth"], "left").select("_conv", "_depth", *NODE, *figures)
               .repartition("_conv").sortWithinPartitions("_conv", "_depth"))
    sums = (carried.mapInArrow(_add_up, "_a bigint, _b bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
            .groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    full = (nodes.join(sums, NODE, "left").select(
        *NODE, *PARENT, "conv_id", "depth", "n_convs", count("n_children"), count("n_leaves"), count("saved_tokens"))).checkpoint()

    ids = paths.where(F.col("_depth") == 1).select(F.col("_conv").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id")).distinct()
    top = full.where(F.col("depth") == 1).agg(
        F.count(F.lit(1)).alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    first = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where(F.col("n_convs") > 0)
    # Both sides have one row.
    root = first.join(F.broadcast(top), F.lit(True)).select(
        *(F.lit(0).cast("bigint").alias(c) for c in NODE), "conv_id", F.lit(0).cast("bigint").alias("depth"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    smallest = ids.select(F.min("conv_id")).scalar()
    return (_with_parents(full).withColumn("parent_conv_id", F.when(F.col("depth") == 1, smallest).otherwise(F.col("parent_conv_id")))
            .select(*root.columns).unionByName(root))


def conversation_ends(paths: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(_a, _b, conv_id): the node where each conversation ends."""
    ends = paths.where(F.col("_depth") == F.col("_turns")).select(*NODE, F.col("_conv").alias("conv_id"))
    if conversations is None:
        return ends
    zero = [F.lit(0).cast("bigint").alias(c) for c in NODE]
    turnless = conversations.select("conv_id").distinct().join(ends, "conv_id", "left_anti").select(*zero, "conv_id")
    return ends.unionByName(turnless)


def digest_of_ids(ends: DataFrame) -> DataFrame:
    """(_a, _b, ends_sha256): SHA-256 of each node's ids, ascending and comma-joined.

    Ids are joined in blocks by many tasks; the digest then reads a node's
    blocks in order, one at a time.
    """
    block = F.shiftright("conv_id", 16)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = (ends.groupBy(*NODE, block.alias("_block")).agg(joined.alias("_ids"))
              .repartition(*NODE).sortWithinPartitions(*NODE, "_block"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "_ids"))):
                if node is not None and node != (a, b):
                    done.append((*node, state.hexdigest()))
                    state = hashlib.sha256()
                elif node is not None:
                    state.update(b",")
                node = a, b
                state.update(ids.encode())
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(*node, state.hexdigest())])

    return blocks.mapInArrow(digests, "_a bigint, _b bigint, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
                                      ["_a", "_b", "ends_sha256"])
