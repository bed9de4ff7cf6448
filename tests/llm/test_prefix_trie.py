"""The trie of conversation prefixes against plain dictionaries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from pulsegrid.llm.prefix_trie import PerfectTable
from pulsegrid.llm.queries import trie_nodes

TURNS = "conv_id bigint, turn int, role string, text string, depth int"
digest = lambda ids: sha256(",".join(map(str, ids)).encode()).hexdigest()


def brute_trie(rows, more=()):
    turns = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    below = {n: [m for m in members if m[:len(n)] == n] for n in members}
    children = {n: sum(len(m) == len(n) + 1 for m in below[n]) for n in members}
    return Counter((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n],
                    sum(not children[x] for x in below[n]),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[n] if x), digest(ends[n]))
                   for n, m in members.items())


def test_perfect_table_gives_each_key_its_own_place():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 50, 3000, dtype=np.uint64), np.arange(3000, dtype=np.uint64)
    table = PerfectTable(a, b)
    assert sorted(table.places(a, b).tolist()) == list(range(3000))
    with pytest.raises(KeyError):
        table.places(a[:1], b[:1] + np.uint64(9999))


def test_trie_of_conversations_that_share_turns(spark):
    # Chat turns are made up for the test: few different texts, so that many prefixes are shared.
    draw = random.Random(6)
    rows = [(c, t, draw.choice(["user", "user", None]), draw.choice(["hi", "hi", "", None, "é?"]), 1)
            for c in range(300) for t in range(draw.randrange(1, 7))]
    rows += [(900 + c, t, "user", "same", 1) for c in range(200) for t in range(3)]   # one large group
    rows += [(2000, t, "user", f"long {t}", 1) for t in range(400)]                    # one very long conversation
    rows += [(2001, None, "user", "first", 1), (2001, 0, "user", "later", 1), (2001, 0, "user", "later", 1)]
    more = [5, 3000, 3001]
    ids = spark.createDataFrame([(c,) for c in more], "conv_id bigint")
    conversations = ids.unionByName(spark.createDataFrame(rows, TURNS).select("conv_id"))
    found = trie_nodes(spark.createDataFrame(rows, TURNS).repartition(5), conversations)
    assert Counter(tuple(r) for r in found.collect()) == brute_trie(rows, more)


def test_no_turns_leave_the_root_or_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    ids = spark.createDataFrame([(7,), (4,)], "conv_id bigint")
    assert [tuple(r) for r in trie_nodes(none, ids).collect()] == [(4, 0, None, 2, 0, 1, 0, digest([4, 7]))]
    assert trie_nodes(none, ids.limit(0)).count() == 0
