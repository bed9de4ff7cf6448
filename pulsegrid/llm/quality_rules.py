"""Quality rules that vote, weighted by how often each proves right.

A filter that demands every rule throws out good text for one odd trait.
Here a rule votes good, votes bad, or abstains where its measure says
little.  No labels are needed: expectation-maximisation finds the accuracy
of each rule from how the rules agree over all documents, and the votes,
weighted by it, give the chance that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.words import SPACE, Words, mix, span_hashes, text_blocks, windows

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
NEWLINE = 10


def _sums(part: Words, marks: np.ndarray) -> np.ndarray:
    """How many marked bytes each row of a block has."""
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64)[part.text_ends - 1]))


def _lines(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per row: lines that hold a word, and those of them seen before in the text."""
    last = part.text_ends - 1  # the added space, which is in no line
    ends = np.union1d(np.flatnonzero(part.raw == NEWLINE), last)
    starts = np.append(0, ends + 1)[:-1]
    row = np.searchsorted(last, ends)
    worded = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    row = row[worded]
    key = span_hashes(part.raw, starts[worded], ends[worded]) + mix(row.astype(np.uint64))
    first = np.unique(key, return_index=True)[1]
    lines = np.bincount(row, minlength=part.rows)
    return lines, lines - np.bincount(row[first], minlength=part.rows)


def _repeated_words(part: Words, n: int = 3) -> np.ndarray:
    """Per row: words that lie in a run of n words which the text has twice or more."""
    row = part.row
    at, key = windows(part.hashes(), row, n)
    _, which, count = np.unique(key + mix(row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[count[which] > 1]
    covered = np.zeros(len(row), dtype=bool)
    for k in range(n):
        covered[again + k] = True
    return np.bincount(row[covered], minlength=part.rows)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, measures): counts over each whole text, all 0 for a null or empty one.

    n_words; word_chars, the characters within words; n_symbols, characters
    out of #*$%&|<>; n_lines, lines that hold a word; n_dup_lines, those
    equal to an earlier one; n_repeat_words, words within runs of three that
    occur twice or more; n_capitals, letters A-Z.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch.column("body"), block_bytes=1 << 18):
                # A character's first byte is no continuation byte.
                chars = (part.data != SPACE) & ((part.data & 0xC0) != 0x80)
                lines, copies = _lines(part)
                found = [part.counts, _sums(part, chars), _sums(part, SYMBOLS[part.raw]), copies,
                         _repeated_words(part), lines, _sums(part, CAPITALS[part.raw])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, part.rows), *(pa.array(x.astype(np.int64)) for x in found)],
                    ["id", *MEASURES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(measured, f"id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))
            .withColumnRenamed("id", id_col))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Each rule's vote from the measures: 1 good, -1 bad, 0 abstains."""
    words, lines = F.nullif("n_words", F.lit(0)), F.nullif("n_lines", F.lit(0))
    length, symbols = F.col("word_chars") / words, F.col("n_symbols") / words
    repeats, copies = F.col("n_repeat_words") / words, F.col("n_dup_lines") / lines
    capitals = F.col("n_capitals") / F.nullif("word_chars", F.lit(0))
    return {
        "enough_words": _vote(F.col("n_words"), F.col("n_words") >= 100, F.col("n_words") < 20),
        "word_length": _vote(length, length.between(3, 10), ~length.between(2, 15)),
        "few_symbols": _vote(symbols, symbols < 0.05, symbols > 0.2),
        "few_repeats": _vote(repeats, repeats < 0.1, repeats > 0.3),
        "own_lines": _vote(copies, (copies < 0.05) & (F.col("n_lines") > 1), copies > 0.3),
        "few_capitals": _vote(capitals, capitals < 0.1, capitals > 0.3),
    }


def rule_evidence(votes: np.ndarray, count: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How votes speak for each kind of bad document against a good one.

    `votes` holds the distinct combinations of votes, `count` how many
    documents cast each.  Junk mostly fails one rule and passes the others,
    so there is one kind of bad document for each rule, and every rule has
    an accuracy for good documents and one for each bad kind.
    Expectation-maximisation starts from the belief that a bad vote means
    its rule's kind.  Returns start[kind] and evidence[kind, rule] for a
    bad and a good vote, as log-odds; without documents all are 0.
    """
    kinds = votes.shape[1]
    if not count.sum():
        return np.zeros(kinds), np.zeros((kinds, kinds, 2))
    cast = (votes[:, :, None] == np.array([-1, 1])).astype(float)
    bad = votes < 0
    share = np.column_stack([~bad.any(axis=1), bad / np.maximum(bad.sum(axis=1, keepdims=True), 1)]) + 0.001
    # Rules are presumed right, with the weight of half the documents: good
    # ones pass every rule, and each bad kind fails its own.  A tenth of that
    # weight says that a bad kind passes the other rules.
    presumed = np.ones((kinds + 1, kinds, 2))
    presumed[0, :, 1] += 0.5 * count.sum()
    presumed[1:, :, 1] += 0.05 * count.sum() * (1 - np.eye(kinds))
    presumed[1:, :, 0] += 0.5 * count.sum() * np.eye(kinds)
    for _ in range(rounds):
        share = share / share.sum(axis=1, keepdims=True) * count[:, None]
        seen = np.einsum("pk,prv->krv", share, cast) + presumed
        logs = np.log(seen / seen.sum(axis=2, keepdims=True))
        sizes = np.log(share.sum(axis=0) + 1)
        odds = sizes + np.einsum("krv,prv->pk", logs, cast)
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
    return sizes[1:] - sizes[0], logs[1:] - logs[0]


def judge(measures: DataFrame, out_col: str = "good_chance") -> DataFrame:
    """The measures with each document's chance to be good added.

    Reads its input twice: once to learn the accuracies over all documents,
    of which only the counts of vote combinations reach the driver, and once
    to weigh the votes.
    """
    votes = rules()
    cast = measures.groupBy(*(vote.alias(name) for name, vote in votes.items())).count().collect()
    table = np.array([[row[name] for name in votes] for row in cast], dtype=float).reshape(-1, len(votes))
    start, evidence = rule_evidence(table, np.array([row["count"] for row in cast], dtype=float))
    voted = measures.withColumn("_votes", F.array(*votes.values()))
    against = F.lit(0.0)
    for odds, kind in zip(start.tolist(), evidence.tolist()):
        total = F.lit(odds)
        for place, (bad, good) in enumerate(kind):
            vote = F.col("_votes")[place]
            total = total + F.when(vote > 0, good).when(vote < 0, bad).otherwise(0.0)
        against = against + F.exp(total)
    return voted.withColumn(out_col, 1 / (1 + against)).drop("_votes")
