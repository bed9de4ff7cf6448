"""SimHash fingerprints of documents and the groups of near copies they form.

Fingerprints within `errors` bits of each other are linked by a binary trie
joined with itself.  With the 64 bits cut into blocks, two linked
fingerprints agree on all blocks but `errors`; so the trie is built once for
every choice of agreeing blocks, with those bits at its top, where no error
is left to spend.  Below such a top, pairs of nodes are walked down together:
differing bits add up, and a pair is dropped when they exceed the budget.
The tops spread the work: one holds at most 2**22 different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.columns import free_name
from pulsegrid.llm.words import PLAIN, text_blocks
from pulsegrid.operators.coview import connected_components

BITS = 64
BLOCKS = 6
#: XXH64 with this seed is what Spark's own xxhash64 computes.
SEED = 42
LOWER = PLAIN.copy()
LOWER[65:91] += 32


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, fingerprint): a signed 64-bit SimHash of each whole text.

    A-Z count as a-z.  Each run of `shingle` words, joined by spaces, votes
    with the bits of its hash; a bit is set if over half the votes set it.
    A text with fewer words is one shingle; an empty or null one gives zero.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch.column("body"), LOWER, 1 << 18):
                data, _ = part.joined()
                data = data.tobytes()
                ends = np.cumsum(part.ends - part.starts + 1)
                starts = np.append(0, ends)[:-1]
                bounds = part.bounds
                votes = np.maximum(part.counts - shingle + 1, np.minimum(part.counts, 1))
                # The first word of each shingle, then its last one.
                row = np.repeat(np.arange(part.rows), votes)
                first = np.arange(len(row)) - np.repeat(np.cumsum(votes) - votes, votes) + bounds[row]
                last = np.minimum(first + shingle, bounds[row + 1]) - 1
                digest = xxhash.xxh64_intdigest
                hashes = np.array([digest(data[a:z], SEED) for a, z in
                                   zip(starts[first].tolist(), (ends[last] - 1).tolist())], dtype="<u8")
                prints = np.zeros(part.rows, dtype="<u8")
                if len(hashes):
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    some = np.flatnonzero(votes)
                    sums = np.add.reduceat(bits, (np.cumsum(votes) - votes)[some], axis=0, dtype=np.int32)
                    over = (2 * sums > votes[some][:, None]).astype(np.uint8)
                    prints[some] = np.packbits(over, axis=1, bitorder="little").view("<u8")[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, part.rows), pa.array(prints.view(np.int64))],
                    ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("body"))
    return (rows.mapInArrow(hashed, "id bigint, fingerprint bigint")
            .select(F.col("id").alias(id_col), "fingerprint"))


def _tops(errors: int) -> list[list[int]]:
    """Bit orders, one for each choice of blocks that must agree, those first."""
    blocks = np.array_split(np.arange(BITS), BLOCKS)
    return [[int(b) for k in (*same, *(set(range(BLOCKS)) - set(same))) for b in blocks[k]]
            for same in combinations(range(BLOCKS), BLOCKS - errors)]


def _top_bits(errors: int) -> int:
    """The fewest bits that BLOCKS - errors blocks hold."""
    return sum(sorted(len(b) for b in np.array_split(np.arange(BITS), BLOCKS))[:BLOCKS - errors])


def trie_pairs(keys: np.ndarray, top: int, errors: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), i < j, of sorted distinct keys that differ in 1 to `errors` bits below `top`.

    A node is a range of the keys, and all pairs of nodes on a level take
    one step down at a time.
    """
    heads = keys >> np.uint64(BITS - top)
    cuts = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])[:len(keys)])
    lo_a, hi_a = cuts, np.append(cuts[1:], len(keys))
    many = hi_a - lo_a > 1
    lo_a, hi_a = lo_a[many], hi_a[many]
    lo_b, hi_b, spent = lo_a, hi_a, np.zeros(len(lo_a), dtype=np.int64)
    for level in range(top, BITS):
        bit = (keys >> np.uint64(BITS - 1 - level)) & np.uint64(1)
        ones = np.append(0, np.cumsum(bit)).astype(np.int64)
        mid_a, mid_b = hi_a - (ones[hi_a] - ones[lo_a]), hi_b - (ones[hi_b] - ones[lo_b])
        own = lo_a == lo_b
        steps = [(lo_a, mid_a, lo_b, mid_b, spent, True), (mid_a, hi_a, mid_b, hi_b, spent, True),
                 (lo_a, mid_a, mid_b, hi_b, spent + 1, True), (mid_a, hi_a, lo_b, mid_b, spent + 1, ~own)]
        kept = []
        for a, b, c, d, cost, new in steps:
            # A node paired with itself needs two keys; other pairs one each.
            on = (a < b) & (c < d) & (cost <= errors) & new & ((a != c) | (b - a > 1))
            kept.append([x[on] for x in (a, b, c, d, cost)])
        lo_a, hi_a, lo_b, hi_b, spent = (np.concatenate(x) for x in zip(*kept))
    return np.minimum(lo_a, lo_b), np.maximum(lo_a, lo_b)


def _spanning(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of `size` places, the smallest place that the pairs connect it to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_links(classes: DataFrame, errors: int) -> DataFrame:
    """(a, b): links that connect all `rep`s whose fingerprints are near.

    `classes` holds (fingerprint, rep) with distinct fingerprints.  Under
    each top of the trie the links form a spanning forest, so their number
    follows that of the fingerprints even where all are near each other.
    """
    orders, top = _tops(errors), _top_bits(errors)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            for table, order in enumerate(orders):
                key = np.zeros(len(prints), dtype=np.uint64)
                for bit in order:
                    key = (key << np.uint64(1)) | ((prints >> np.uint64(bit)) & np.uint64(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), table, dtype=np.int32)),
                     pa.array((key >> np.uint64(BITS - top)).view(np.int64)), pa.array(key.view(np.int64)),
                     batch.column("rep")], ["table", "top", "key", "rep"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(part: pa.Table) -> pa.RecordBatch:
            table, rep = part["table"].to_numpy(), part["rep"].to_numpy()
            key = part["key"].to_numpy().view(np.uint64)
            found = []
            for t in np.unique(table):
                at = np.flatnonzero(table == t)
                at = at[np.argsort(key[at])]
                label = _spanning(len(at), *trie_pairs(key[at], top, errors))
                found.append((rep[at], rep[at[label]]))
            a, b = (np.concatenate(x) for x in zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Whole tops are joined; the last one may go on in the next batch.
            head = batch.column("top").to_numpy()
            cuts = np.flatnonzero(np.append(True, head[1:] != head[:-1])[:len(head)])
            if held and len(head) and (len(cuts) > 1 or head[0] != held[-1].column("top")[-1].as_py()):
                cut = int(cuts[-1]) if head[0] == held[-1].column("top")[-1].as_py() or len(cuts) > 1 else 0
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, batch = [], batch.slice(cut)
            if batch.num_rows:
                held.append(batch)
        if held:
            yield links(pa.Table.from_batches(held))

    spread = (classes.mapInArrow(tables, "table int, top bigint, key bigint, rep bigint")
              .repartition("table", "top").sortWithinPartitions("top", "table"))
    return spread.mapInArrow(joined, "a bigint, b bigint")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 3, errors: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most `errors` bits are linked,
    and component_id is the smallest id that links lead to, the document's
    own included.  Equal texts always share a group, empty and null ones
    too.  Rows that share an id stay apart in the result.  A row with a null
    id joins the group of its fingerprint and is never its smallest id; if a
    group has no other rows, component_id is null.
    """
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    classes = (prints.groupBy("fingerprint").agg(F.min(id_col).alias("rep"))).checkpoint()
    groups = connected_components(near_links(classes.where(F.col("rep").isNotNull()), errors))
    named = (classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
             .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, errors: int = 2) -> DataFrame:
    """The documents, all columns unchanged, with one left of each group of near copies.

    The smallest id stays.  A row without id counts as one with a very large
    id made from its text; of rows that share an id, one stays.
    """
    large, key = F.lit(1 << 62), free_name(docs, "_key")
    keyed = docs.withColumn(key, F.coalesce(F.col(id_col), large + F.pmod(F.xxhash64(text_col), large)))
    groups = near_copies(keyed, key, text_col, shingle, errors)
    first = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)
