"""Removal of word passages that an earlier document already holds.

The search uses fixed-block anchors.  Every window of 2b - 1 words holds one
whole block of b words that starts at a multiple of b in its document, so
these non-overlapping blocks index all windows with one entry in b words:

1. Every rolling gram of b words probes the blocks, and both sides of a hit
   are reported back to their documents.
2. Around hits only, whole windows are compared: each window stays in the
   document with the smallest id that holds it.
3. Each document drops the words of its other windows.  Windows that follow
   each other overlap, so a hit grows to the whole repeated passage.

Hashes travel in arrays, one row per task and bucket.  A task settles the
repeats among its own documents and sends each hash once, so a passage that
a third of all documents share costs one entry per task, not one per copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.words import Words, mix, text_blocks, windows

#: Hashes that a task gathers before it sends them off.
GATHER = 2_000_000
BLOCK = 1


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _meet_blocks(owner: np.ndarray, key: np.ndarray, settled: bool):
    """Grams that equal a block elsewhere, then one entry for each gram.

    The lowest bit of a key marks blocks.  Among a task's own documents any
    repeated gram counts as found and is sent on as a block, so that its one
    entry stands for all; comparing whole windows later sorts out the rest.
    """
    one = key.dtype.type(BLOCK)
    order = np.argsort(key | one, kind="stable")
    owner, key = owner[order], key[order]
    starts = _runs(key | one)
    sizes = np.diff(np.append(starts, len(key)))
    block = np.maximum.reduceat(key & one, starts) > 0 if len(key) else starts > 0
    found = np.repeat((sizes > 1) & (block | (not settled)), sizes)
    return owner[found], key[found] | one, owner[starts], (key[starts] | one) ^ (one * ~(block | (sizes > 1)))


def _meet_windows(owner: np.ndarray, key: np.ndarray, settled: bool):
    """Windows that a smaller owner holds too, then each window's smallest owner."""
    order = np.lexsort((owner, key))
    owner, key = owner[order], key[order]
    starts = _runs(key)
    found = owner > np.repeat(owner[starts], np.diff(np.append(starts, len(key))))
    return owner[found], key[found], owner[starts], key[starts]


def _packed(group: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """The distinct groups, and each column's values of a group as bytes."""
    order = np.argsort(group, kind="stable")
    starts = _runs(group[order])
    out = [pa.array(group[order][starts])]
    for values in columns:
        offsets = np.append(starts, len(values)) * values.itemsize
        out.append(pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values[order])]))
    return out


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _exchange(df: DataFrame, grams: Callable[[pa.RecordBatch], Iterator[tuple]], meet: Callable,
              kind: type, buckets: int) -> DataFrame:
    """(owner, keys): the keys of every owner that `meet` finds within df.

    `grams` yields (owners, 64-bit hashes) of a record batch.  `kind` is the
    width in which hashes are sent; their bucket comes from the upper bits.
    """
    def send(owner: np.ndarray, key: np.ndarray, bucket: np.ndarray, found: bool) -> pa.RecordBatch:
        order = np.argsort(owner, kind="stable")  # equal owners side by side compress well
        bucket = (bucket[order] % np.uint64(buckets)).astype(np.int32)
        ids, owners, keys = _packed(bucket, owner[order], key[order].astype(kind))
        return pa.RecordBatch.from_arrays([ids, pa.array([found] * len(ids), pa.bool_()), owners, keys],
                                          ["bucket", "found", "owners", "keys"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            owner, key, one_owner, one_key = meet(*map(np.concatenate, zip(*parts)), False)
            yield send(owner, key, mix(owner.view(np.uint64)), True)
            yield send(one_owner, one_key, one_key >> np.uint64(32), False)

        parts = []
        for batch in batches:
            for part in grams(batch):
                parts.append(part)
                if sum(len(owner) for owner, _ in parts) >= GATHER:
                    yield from flush()
                    parts = []
        if parts:
            yield from flush()

    def settle(table: pa.Table) -> pa.Table:
        sent = table.filter(pa.compute.invert(table["found"]))
        known = table.filter(table["found"])
        owner, key, _, _ = meet(_unpacked(sent["owners"], np.int64), _unpacked(sent["keys"], kind), True)
        owner = np.append(_unpacked(known["owners"], np.int64), owner)
        key = np.append(_unpacked(known["keys"], kind), key)
        order = np.argsort(owner, kind="stable")
        owner, key = owner[order], key[order]
        home = (mix(owner.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        return pa.Table.from_arrays(_packed(home, owner, key), ["home", "owners", "keys"])

    def deliver(table: pa.Table) -> pa.Table:
        return pa.Table.from_arrays(_packed(_unpacked(table["owners"], np.int64), _unpacked(table["keys"], kind)),
                                    ["owner", "keys"])

    sent = df.mapInArrow(gather, "bucket int, found boolean, owners binary, keys binary")
    found = sent.groupBy("bucket").applyInArrow(settle, "home int, owners binary, keys binary")
    return found.groupBy("home").applyInArrow(deliver, "owner bigint, keys binary")


def _reported(batch: pa.RecordBatch, part: Words, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of what an exchange has found for the rows of a block."""
    blobs = batch.column("keys").slice(part.first, part.rows).fill_null(b"").to_pylist()
    sizes = [len(x) // np.dtype(kind).itemsize for x in blobs]
    return np.repeat(np.arange(part.rows), sizes), np.frombuffer(b"".join(blobs), dtype=kind)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 13, bucket_bytes: int = 1 << 24) -> DataFrame:
    """Drop each word that lies in a window which an earlier document holds.

    A window is `window` consecutive words of one document, and documents
    are ordered by their integral id.  Returns (id, text, n_words,
    n_removed), where text holds the kept words joined by single spaces.

    A null text counts as empty.  Rows with a null id are returned whole and
    are no source for others; rows that share an id count as one document,
    so neither loses words to the other.  Columns other than id and text are
    not used.  `bucket_bytes` of text are compared in one task at a time.
    """
    b = (window + 1) // 2
    texts = docs.select(F.col(id_col).cast("bigint").alias("owner"), F.col(text_col).alias("body"))
    size = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = size // bucket_bytes + 1

    def owned(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        has_id = batch.column("owner").is_valid().to_numpy(zero_copy_only=False)
        ids = batch.column("owner").fill_null(0).to_numpy()
        for part in text_blocks(batch.column("body")):
            rows = slice(part.first, part.first + part.rows)
            yield part, ids[rows], has_id[rows]

    def probes(batch: pa.RecordBatch) -> Iterator[tuple]:
        for part, ids, has_id in owned(batch):
            row = part.row
            at, gram = windows(part.hashes(), row, b)
            block = (at - part.bounds[row[at]]) % b == 0
            gram = (gram & ~np.uint64(BLOCK)) | block.astype(np.uint64)
            known = has_id[row[at]]
            yield ids[row[at]][known], gram[known]

    def candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        for part, ids, has_id in owned(batch):
            _, hit = _reported(batch, part, np.uint32)
            if len(hit):
                row, words = part.row, part.hashes()
                at, gram = windows(words, row, b)
                hits = np.zeros(len(words) + 1, dtype=np.int64)
                hits[at + 1] = np.isin(gram.astype(np.uint32) | np.uint32(BLOCK), hit)
                hits = np.cumsum(hits)
                at, whole = windows(words, row, window)
                near = (hits[at + window - b + 1] > hits[at]) & has_id[row[at]]
                yield ids[row[at[near]]], whole[near]

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in owned(batch):
                drop = np.zeros(len(part.starts), dtype=bool)
                of, key = _reported(batch, part, np.uint64)
                if len(key):
                    row = part.row
                    at, whole = windows(part.hashes(), row, window)
                    gone = at[np.isin(mix(whole + row[at].astype(np.uint64)), mix(key + of.astype(np.uint64)))]
                    for k in range(window):
                        drop[gone + k] = True
                data, ends = part.joined(~drop)
                data, cuts = data.tobytes(), [0, *ends.tolist()]
                yield pa.RecordBatch.from_arrays([
                    batch.column("owner").slice(part.first, part.rows),
                    pa.array([data[a:max(a, z - 1)] for a, z in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string()),
                    pa.array(part.counts.astype(np.int64)),
                    pa.array(np.diff(np.append(0, np.cumsum(drop))[part.bounds]).astype(np.int64)),
                ], ["owner", "kept", "n_words", "n_removed"])

    # Both joins shuffle the same texts by id, which Spark does once.
    hits = _exchange(texts, probes, _meet_blocks, np.uint32, buckets)
    repeated = _exchange(texts.join(hits, "owner", "left"), candidates, _meet_windows, np.uint64, buckets)
    out = texts.join(repeated, "owner", "left").mapInArrow(
        kept, "owner bigint, kept string, n_words bigint, n_removed bigint")
    return out.select(F.col("owner").alias(id_col), F.col("kept").alias(text_col), "n_words", "n_removed")
