"""Periodic runs of words against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from pulsegrid.llm.periodic import find_runs, lyndon_lengths, runs_in

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words, min_length=2, min_exponent=2):
    """Every stretch that holds a period and no neighbour extends, by its smallest period."""
    found = {}
    for p in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > start and end - start + p >= max(min_length, min_exponent * p):
                found.setdefault((start, end - start + p), p)
            start = end + 1
    # A multiple of a run's period holds in the same stretch only, so the first one found is the smallest.
    return sorted((a, n, p) for (a, n), p in found.items())


def test_lyndon_words_are_the_longest_at_their_place():
    draw = random.Random(5)
    is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
    for _ in range(200):
        word = [draw.randrange(3) for _ in range(draw.randrange(1, 12))]
        longest = [max(n for n in range(1, len(word) - k + 1) if is_lyndon(word[k:k + n])) for k in range(len(word))]
        assert lyndon_lengths(np.array(word)).tolist() == longest


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_all_runs_are_found(letters):
    draw = random.Random(letters)
    for size in [0, 1, 2, *(draw.randrange(3, 60) for _ in range(150))]:
        values = [draw.randrange(letters) for _ in range(size)]
        for limits in ((2, 2), (6, 4)):
            assert runs_in(np.array(values, dtype=np.int64), *limits) == brute_runs(values, *limits)


def test_documents_keep_one_period_of_each_run(spark):
    draw = random.Random(8)
    texts = [None, "", " \n", "a", "x " * 6, "x " * 5, "é ü " * 4 + "é", "a b c d " * 3, "one  two\tone two one two one two one",
             "p " * 40_000, *(" ".join(draw.choices("ab", k=draw.randrange(80))) for _ in range(60))]
    # A column with the new one's name, and texts that repeat.
    rows = [(k, text, "mine", 7) for k, text in enumerate([*texts, *texts[:8]])] + [(None, "q " * 9, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, start int").repartition(3)
    expected = Counter()
    for doc_id, text, _, start in rows:
        words = WORD.findall(text or "")
        runs = [(0, len(words), 1)] if len(words) == 40_000 else brute_runs(words, 6, 4)
        drop = {i for a, n, p in runs for i in range(a + p, a + n)}
        expected[doc_id, text, start, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in drop)] += 1
    found = find_runs(df)
    assert found.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    assert Counter((r.doc_id, r.text, r.start, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()) == expected
    assert find_runs(df.limit(0)).count() == 0
