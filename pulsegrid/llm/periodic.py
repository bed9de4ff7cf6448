"""Periodic runs of words, found from Lyndon roots.

A run is a stretch of words that repeats with a smallest period and that no
neighbouring word extends.  Every run holds a Lyndon word as long as its
period that is the longest one at its first place, under one of the two
orders of the words (the given one or its reverse).  So the longest Lyndon
words at all places, once for either order, name every period and place that
a run can have, and comparing words outwards from there gives its ends.

The longest Lyndon words come from the first phase of Baier's suffix sorter,
which groups places by exactly that word.  Each text is searched on its own
inside `mapInArrow`, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pulsegrid.llm.words import Words, mix, text_blocks

_FIELDS = ("start", "length", "period")
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in _FIELDS]))
RUN_TYPE = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in _FIELDS]))


def lyndon_lengths(values: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Groups of places are visited from the highest to the lowest.  Each place
    of a group points to the nearest earlier place in a lower group, whose
    word it continues; places that are continued move to a new group right
    above their old one, the more often continued the higher.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:n])
    last = np.append(first[1:], n)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(first, last - first)
    rank, places = rank.tolist(), order.tolist()
    # A group is known by its first cell in the sorted order, and found by its last one.
    members = {a: places[a:b] for a, b in zip(first.tolist(), last.tolist())}
    size = {a: len(group) for a, group in members.items()}
    first_at = {b - 1: a for a, b in zip(first.tolist(), last.tolist())}
    length, lower = [1] * n, [-1] * n
    cell = n - 1
    while cell >= 0:
        group = first_at[cell]
        cell = group - 1
        continued: dict[int, int] = {}
        for i in sorted(x for x in members.pop(group) if rank[x] == group):
            j = i - 1
            while j >= 0 and rank[j] >= group:
                j = lower[j]
            lower[i] = j
            step = length[i]
            if j >= 0:
                continued[j] = continued.get(j, 0) + 1
        moves = defaultdict(list)
        for j, times in continued.items():
            moves[-times, rank[j]].append(j)
            length[j] += times * step
        for (_, old), moved in sorted(moves.items()):
            end = old + size[old]
            new = end - len(moved)
            if new == old:
                # The whole group moves, so it only keeps its cells.
                members[old] = moved
                continue
            size[old] -= len(moved)
            first_at[new - 1], first_at[end - 1] = old, new
            members[new], size[new] = moved, len(moved)
            for j in moved:
                rank[j] = new
    return np.array(length, dtype=np.int64)


def _equal_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two sequences agree."""
    n, at, block = min(len(a), len(b)), 0, 16
    while at < n:
        differ = a[at:at + block][:n - at] != b[at:at + block][:n - at]
        if differ.any():
            return at + int(differ.argmax())
        at, block = at + block, block * 4
    return n


def runs_in(values: np.ndarray, min_length: int = 2, min_exponent: int = 2) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least `min_length` values that
    hold their period `min_exponent` times or more; in order of start and period."""
    found = set()
    for ordered in (values, -values):
        period = lyndon_lengths(ordered)
        place = np.arange(len(values))
        # A run goes on after its root or before it.
        after, before = place + period, place - 1
        near = np.zeros(len(values), dtype=bool)
        inside = after < len(values)
        near[inside] = values[place[inside]] == values[after[inside]]
        inside = before >= 0
        near[inside] |= values[before[inside]] == values[after[inside] - 1]
        reached: dict[int, int] = {}
        for i in np.flatnonzero(near).tolist():
            p = int(period[i])
            if i + p <= reached.get(p, 0):
                continue  # within the last run of this period
            end = i + p + _equal_for(values[i:], values[i + p:])
            start = i - _equal_for(values[:i][::-1], values[:i + p][::-1])
            if end - start >= 2 * p:
                reached[p] = end
                if end - start >= max(min_length, min_exponent * p):
                    found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _text_runs(part: Words, min_length: int, min_exponent: int) -> Iterator[tuple[int, tuple[int, int, int]]]:
    """(row, run) of all texts of a block; a run starts at a word number of its text."""
    bounds, row = part.bounds, part.row
    if not len(row):
        return
    # Every word of a run occurs in its text at least as often as the run holds
    # its period.  Rarer words therefore cut a text into parts with runs of their own.
    keyed = mix(part.hashes() + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, value, count = np.unique(keyed, return_inverse=True, return_counts=True)
    common = np.concatenate([[False], count[value] >= min_exponent, [False]])
    starts_text = np.zeros(len(row) + 2, dtype=bool)
    starts_text[bounds[:-1] + 1] = True
    first = np.flatnonzero(common[1:-1] & (~common[:-2] | starts_text[1:-1]))
    end = np.flatnonzero(common[1:-1] & (~common[2:] | starts_text[2:])) + 1
    for a, b in zip(first.tolist(), end.tolist()):
        if b - a >= min_length:
            offset = a - int(bounds[row[a]])
            for start, length, period in runs_in(value[a:b], min_length, min_exponent):
                yield int(row[a]), (start + offset, length, period)


def find_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_exponent: int = 4,
              runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """The documents, all other columns unchanged, with their runs and the text without repeats.

    `runs` lists (start, length, period) in words, in order of start and
    period, of every run of at least `min_length` words that holds its period
    `min_exponent` times or more.  `collapsed` joins by one space the words
    that are left when each run keeps its first period only.  A null or empty
    text has no runs and collapses to an empty one; rows that repeat are each
    answered.  Columns that already have the new names are replaced.
    """
    if min_exponent < 2 or min_length < 2:
        raise ValueError("a run holds its period at least twice")
    kept = [c for c in docs.columns if c not in (runs_col, collapsed_col)]
    sent = kept if text_col in kept else [*kept, text_col]
    text_at = sent.index(text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch.column(text_at)):
                runs: list[list] = [[] for _ in range(part.rows)]
                keep, bounds = np.ones(len(part.starts), dtype=bool), part.bounds
                for row, run in _text_runs(part, min_length, min_exponent):
                    runs[row].append(run)
                    start, length, period = run
                    keep[bounds[row] + start + period:bounds[row] + start + length] = False
                data, ends = part.joined(keep)
                # Each kept word is followed by a space; a text's last one goes.
                starts = np.concatenate([[0], ends[:-1]])
                text = data.tobytes()
                texts = [text[a:max(a, b - 1)] for a, b in zip(starts.tolist(), ends.tolist())]
                listed = [[dict(zip(_FIELDS, run)) for run in sorted(own, key=lambda r: (r[0], r[2]))] for own in runs]
                rows = batch.slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:len(kept)], pa.array(listed, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                    [*kept, runs_col, collapsed_col])

    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField(runs_col, RUN_TYPE), T.StructField(collapsed_col, T.StringType())])
    return docs.select(*sent).mapInArrow(search, schema)
