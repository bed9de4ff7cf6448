"""Search for benchmark items that have leaked into documents, edited or not.

Word sequences at a small edit distance are turned into sequences at a small
Hamming distance by a random walk (the CGK embedding): at each step the
current word is written out, and a random bit drawn from the word and the
step says whether to move on.  After an edit, two walks soon meet again.

A walk starts at every word of a document and at every word of an item.
Each of several tables has random bits of its own and keys a walk by a few
sampled steps.  Walks with equal keys place the item over the document; then
the exact edit distance between the item and that window decides.  Short
items need shorter walks, and the shortest are looked up word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.words import PLAIN, SPACE, Words, mix, text_blocks, windows

#: Case and punctuation do not count: ASCII letters and digits, lower-cased,
#: and all bytes of other characters make up the words.
FOLD = PLAIN.copy()
FOLD[65:91] += 32
FOLD[[b for b in range(128) if not chr(b).isalnum()]] = SPACE
#: Items longer than this are searched in pieces of this many words.
PIECE = 64
FILTER_BITS = 22


class Walk(NamedTuple):
    """How items of at least `least` words are searched: steps, those sampled, and tables."""

    least: int
    steps: int
    samples: int
    tables: int


#: Longest items first.  Shorter walks meet more often by chance, so only short items use them.
WALKS = (Walk(16, steps=16, samples=6, tables=3), Walk(8, steps=12, samples=5, tables=4))


def walk_keys(words: np.ndarray, walk: Walk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each table, the key of the walk from every word and where it ends."""
    chosen = np.random.default_rng(walk.steps)
    padded = np.append(words, np.zeros(walk.steps, dtype=np.uint64))
    for table in range(walk.tables):
        salt = np.uint64(walk.steps << 8 | table)
        bits = mix(padded + salt)
        sampled = set(chosen.choice(walk.steps, walk.samples, replace=False).tolist())
        at = np.arange(len(words))
        key = np.full(len(words), salt, dtype=np.uint64)
        for step in range(max(sampled) + 1):
            now = bits[at]
            if step in sampled:
                key *= np.uint64(0xD1342543DE82EF95)
                key += now
            at += ((now >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
        yield mix(key), at


class ItemIndex:
    """Items as word hashes, and the walks that start in them by key."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.words, places = [], []
        keys, items, offsets = [], [], []
        #: What documents are searched by: walks, and lengths of items without one.
        self.walks, self.lengths = set(), set()
        for part in text_blocks(texts, FOLD):
            words, bounds = part.hashes(), part.bounds
            for r in range(part.rows):
                whole = words[bounds[r]:bounds[r + 1]]
                for piece in np.array_split(whole, -(-len(whole) // PIECE)) if len(whole) else []:
                    walk = next((w for w in WALKS if len(piece) >= w.least), None)
                    if walk:
                        self.walks.add(walk)
                        found = [(key[end < len(piece)], np.flatnonzero(end < len(piece))) for key, end in walk_keys(piece, walk)]
                    else:
                        self.lengths.add(len(piece))
                        found = [windows(piece, np.zeros(len(piece)), len(piece))[::-1]]
                    for key, start in found:
                        keys.append(key)
                        offsets.append(start)
                        items.append(np.full(len(start), len(self.words)))
                    places.append(part.first + r)
                    self.words.append(piece)
        self.ids = ids.take(pa.array(places, pa.int64()))
        join = lambda parts, kind: np.concatenate([np.empty(0, dtype=kind), *parts]).astype(kind)
        order = np.argsort(join(keys, np.uint64), kind="stable")
        self.keys = join(keys, np.uint64)[order]
        self.items, self.offsets = join(items, np.int64)[order], join(offsets, np.int64)[order]
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def _keyed(self, words: np.ndarray, row: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places, keys) of the words under each way to search them."""
        for walk in self.walks:
            for key, _ in walk_keys(words, walk):
                yield np.arange(len(words)), key
        for length in self.lengths:
            yield windows(words, row, length)

    def places(self, words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, start) for each item that a shared key lays over the words."""
        found = []
        for at, key in self._keyed(words, row):
            some = self.maybe[key >> np.uint64(64 - FILTER_BITS)]
            at, key = at[some], key[some]
            low = np.searchsorted(self.keys, key)
            count = np.searchsorted(self.keys, key, side="right") - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append(np.stack([self.items[entry], np.repeat(at, count) - self.offsets[entry]]))
        item, start = np.unique(np.concatenate(found, axis=1), axis=1)
        return item, start


def edit_distances(items: list[np.ndarray], words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Edits, in words, between each item and the closest part of words[low:high]."""
    sizes = np.array([len(x) for x in items])
    wide = np.arange((high - low).max())
    text = np.where(wide < (high - low)[:, None], words[np.minimum(low[:, None] + wide, len(words) - 1)],
                    np.uint64(0))
    item = np.zeros((len(items), sizes.max()), dtype=np.uint64)
    for k, x in enumerate(items):
        item[k, :len(x)] = x
    column = np.arange(len(wide) + 1, dtype=np.int32)
    row = np.zeros((len(items), len(wide) + 1), dtype=np.int32)  # the part may start anywhere
    best = np.empty(len(items), dtype=np.int32)
    for i in range(item.shape[1]):
        step = row + 1
        np.minimum(step[:, 1:], row[:, :-1] + (text != item[:, i:i + 1]), out=step[:, 1:])
        row = np.minimum.accumulate(step - column, axis=1) + column
        done = sizes == i + 1
        best[done] = row[done].min(axis=1)  # and end anywhere
    return best


def _leaks(part: Words, index: ItemIndex, max_edits: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, item, edits) of the items that the rows of a block hold."""
    words, row, bounds = part.hashes(), part.row, part.bounds
    if not len(words) or not len(index.keys):
        return (np.empty(0, dtype=np.int64),) * 3
    item, start = index.places(words, row)
    size = np.array([len(x) for x in index.words])[item]
    slack = (max_edits * size).astype(np.int64)
    # The key may have matched in a row's first or last words only.
    of = row[np.clip(start + size // 2, 0, len(row) - 1)]
    low, high = np.maximum(start - slack, bounds[of]), np.minimum(start + size + slack, bounds[of + 1])
    fits = high - low >= size - slack
    item, of, low, high, slack = (x[fits] for x in (item, of, low, high, slack))
    edits = [edit_distances([index.words[i] for i in item[k:k + 1000]], words, low[k:k + 1000], high[k:k + 1000])
             for k in range(0, len(item), 1000)]
    edits = np.concatenate([np.empty(0, dtype=np.int64), *edits])
    near = edits <= slack
    return of[near], item[near], edits[near]


def _indexes(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[ItemIndex]:
    """Indexes over all items, each holding about `block_bytes` of text."""
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where(F.col("body").isNotNull())
    blocks = (rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // block_bytes + 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == block).orderBy("id", "body").toArrow()
        yield ItemIndex(part["id"].combine_chunks(), part["body"].combine_chunks())


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.2,
               block_bytes: int = 1 << 22) -> DataFrame:
    """(id, item, edits, similarity) for each document and item that it holds.

    A document holds an item if part of its text differs from the item in
    at most `max_edits` word insertions, deletions and replacements per word
    of the item.  Items over 64 words are searched in pieces, and a document
    holds them if it holds a piece; items under 8 words are found where they
    stand word for word.  Items without a word are in no document, and null
    or empty texts hold nothing.

    Items are a query set: they are read in blocks of about `block_bytes`,
    and each block is compared with all documents in one pass.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    kind, item_kind = rows.schema["id"].dataType, items.schema[item_col].dataType

    def search(index: ItemIndex) -> Callable:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_blocks(batch.column("body"), FOLD, 1 << 18):
                    row, item, edits = _leaks(part, index, max_edits)
                    if len(row):
                        sizes = np.array([len(x) for x in index.words])[item]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("id").take(pa.array(part.first + row)), index.ids.take(pa.array(item)),
                             pa.array(edits.astype(np.int64)), pa.array(1 - edits / sizes)],
                            ["id", "item", "edits", "similarity"])
        return found

    schema = f"id {kind.simpleString()}, item {item_kind.simpleString()}, edits bigint, similarity double"
    parts = [rows.mapInArrow(search(index), schema)
             for index in _indexes(items, item_col, item_text_col, block_bytes)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    best = out.groupBy("id", "item").agg(F.min("edits").alias("edits"), F.max("similarity").alias("similarity"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias("found_item"), "edits", "similarity")


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", max_edits: float = 0.2,
               block_bytes: int = 1 << 22) -> DataFrame:
    """The documents, all columns unchanged, that hold none of the items."""
    def clean(index: ItemIndex) -> Callable:
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for part in text_blocks(batch.column(text_col), FOLD, 1 << 18):
                    keep[part.first + _leaks(part, index, max_edits)[0]] = False
                yield batch.filter(pa.array(keep))
        return kept

    for index in _indexes(items, item_col, item_text_col, block_bytes):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
