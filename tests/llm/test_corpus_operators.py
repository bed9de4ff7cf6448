"""Corpus operators against brute force, on small rows that the tests make up."""

from __future__ import annotations

import json
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pulsegrid.llm import (decontaminate, language, mixture, quality_model, quality_rules, repeats, secrets,
                           sharding, simhash, toolcalls)
from pulsegrid.llm.words import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, keys string, row int"
#: Odd texts, with columns whose names operators use themselves.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (5, "é ü x"), (None, "no id here"), (6, "one")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "k", 0) for i, t in rows], DOCS)


def prose(draw: random.Random, n: int, words: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    return " ".join(draw.choice(words) + draw.choice(words) for _ in range(n))


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_blocks_hold_the_words_of_every_text():
    texts = [None, "", "  a\tb ", "é x" * 50, "z" * 40_000 + " q", "a b"]
    for size in (1, 30, 1 << 20):
        got = []
        for part in text_blocks(pa.array(texts), block_bytes=size):
            data, ends = part.joined()
            data, cuts = data.tobytes().decode(), [0, *ends.tolist()]
            got += [part.raw[a:b].tobytes().decode() for a, b in zip(part.starts, part.ends)]
            assert len(part.hashes()) == part.counts.sum() and len(cuts) == part.rows + 1
            assert data.split() == got[len(got) - len(part.starts):]
        assert got == [w for t in texts for w in WORD.findall(t or "")]


def brute_repeats(rows, n):
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - n + 1):
            if i is not None:
                first[tuple(words[k:k + n])] = min(first.get(tuple(words[k:k + n]), i), i)
    out = Counter()
    for i, text in rows:
        words, drop = WORD.findall(text or ""), set()
        for k in range(len(words) - n + 1):
            if i is not None and first[tuple(words[k:k + n])] < i:
                drop |= set(range(k, k + n))
        kept = " ".join(w for k, w in enumerate(words) if k not in drop)
        out[i, kept, len(words), len(drop)] += 1
    return out


@pytest.mark.parametrize("window", [4, 13])
def test_repeated_passages_go_from_later_documents(spark, window):
    draw = random.Random(window)
    passages = [prose(draw, k) for k in (window - 1, window, 3 * window)]
    rows = ODD + [(k, " ".join([prose(draw, 9), *draw.choices(passages, k=2), prose(draw, 5)])) for k in range(10, 60)]
    rows += [(None, passages[2]), rows[-1], (11, passages[2] + " again " + passages[2])]
    assert rows_of(repeats.remove_repeats(table(spark, rows).repartition(5), window=window)) == brute_repeats(rows, window)


def brute_print(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (bits >> 63 << 64)


def test_near_copies_share_the_smallest_id(spark):
    draw = random.Random(5)
    base = [prose(draw, 200) for _ in range(12)]
    rows = [r for r in ODD if r[0] is not None]
    rows += [(20 + k, base[k % 12].replace(" a", " " + draw.choice("aAbc"), k % 3)) for k in range(60)]
    prints = [(i, brute_print(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    for _ in rows:
        for i, p in prints:
            for j, q in prints:
                if ((p ^ q) & (2 ** 64 - 1)).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    docs = table(spark, rows)
    assert rows_of(simhash.near_copies(docs)) == Counter((i, p, group[i]) for i, p in prints)
    left = simhash.drop_near_copies(table(spark, rows + [(None, "no id here"), (None, "no id here")]))
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == sorted({*group.values(), 0})


def test_trie_finds_each_near_pair_once():
    draw = np.random.default_rng(1)
    keys = draw.integers(0, 1 << 62, 40, dtype=np.uint64)
    near = keys ^ (np.uint64(1) << draw.integers(0, 20, 40, dtype=np.uint64))
    keys = np.unique(np.concatenate([keys, near, near ^ np.uint64(5)]))
    i, j = simhash.trie_pairs(keys, 40, 2)
    expected = {(a, b) for a in range(len(keys)) for b in range(a + 1, len(keys))
                if keys[a] >> np.uint64(24) == keys[b] >> np.uint64(24) and int(keys[a] ^ keys[b]).bit_count() <= 2}
    assert sorted(zip(i.tolist(), j.tolist())) == sorted(expected)


def test_edited_benchmark_items_are_found_and_clean_texts_kept(spark):
    draw = random.Random(9)
    items = [(k, prose(draw, n)) for k, n in enumerate((12, 30, 60, 200))] + [(8, None), (9, ""), (10, "not there")]
    rows = ODD + [(30 + k, prose(draw, 80)) for k in range(20)]
    for k, text in items[:4]:
        words = text.split()
        words[len(words) // 2] = "edited"
        rows.append((100 + k, f"{prose(draw, 40)} {' '.join(words).upper()}, {prose(draw, 40)}"))
    docs, bench = table(spark, rows), spark.createDataFrame(items, "item_id int, text string")
    for block in (1 << 22, 100):
        leaks = decontaminate.find_leaks(docs, bench, block_bytes=block)
        assert {(r.doc_id, r.found_item) for r in leaks.collect()} == {(100 + k, k) for k in range(4)}
    assert rows_of(decontaminate.drop_leaks(docs, bench)) == rows_of(table(spark, rows[:-4]))
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def edits_within(item, words):
    """Fewest word edits that turn the item into some part of the words."""
    row = [0] * (len(words) + 1)
    for k, own in enumerate(item, 1):
        step = [k]
        for j, word in enumerate(words):
            step.append(min(row[j] + (own != word), row[j + 1] + 1, step[j] + 1))
        row = step
    return min(row)


def test_items_of_every_length_are_found(spark):
    # Words are made up; each item is planted twice in a text of its own, exact and with as many edits as allowed.
    draw = random.Random(21)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))
    items, rows, planted = {}, [], defaultdict(set)
    for size in (1, 2, 4, 7, 8, 9, 12, 15, 16, 22, 40, 90):
        for _ in range(40):
            k = len(items)
            items[k] = [word() for _ in range(size)]
            edited = list(items[k])
            for place in draw.sample(range(size), size // 5 if 8 <= size <= 64 else 0):
                edited[place] = draw.choice([word(), f"{edited[place]} {word()}"])
            for number, text in ((2 * k, items[k]), (2 * k + 1, edited)):
                rows.append((number, " ".join([*(word() for _ in range(9)), *text, *(word() for _ in range(9))])))
                planted[size, number % 2].add((number, k))
    found = decontaminate.find_leaks(table(spark, rows), spark.createDataFrame(
        [(k, " ".join(x)) for k, x in items.items()], "item_id int, text string")).collect()
    texts = {k: text.split() for k, text in rows}
    pieces = {k: [x] if len(x) <= 64 else [x[:45], x[45:]] for k, x in items.items()}
    for r in found:
        assert r.edits == min(edits_within(x, texts[r.doc_id]) for x in pieces[r.found_item]) <= len(items[r.found_item]) // 5
    pairs = {(r.doc_id, r.found_item) for r in found}
    for (size, edited), expected in planted.items():
        assert len(expected & pairs) >= (0.9 if edited and size >= 8 else 1) * len(expected), (size, edited)


#: Invented languages: two germanic and two romance codes with letters of their own.
SOUNDS = {"en": "abcdefth", "de": "abcdezkö", "fr": "ouvxyéqu", "es": "ouvxyñll"}


def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    draw = random.Random(2)
    docs = spark.createDataFrame([(k, prose(draw, draw.randint(8, 60), SOUNDS[code]), code) for k in range(400)
                                  for code in [draw.choice(list(SOUNDS))]], "doc_id bigint, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 200"))
    found = language.identify_language(docs.where("doc_id >= 200"), model)
    assert found.where("lang = lang_pred").count() >= 195
    odd = language.identify_language(table(spark, ODD + [(7, "12 + 3")]), model).collect()
    assert {r.lang_pred for r in odd if not re.search("[a-z]", r.text or "")} == {"und"}
    assert all(0 <= r.lang_score <= 1 for r in odd)
    empty = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs.limit(3), empty).collect()} == {"und"}


def test_relatives_are_told_apart_in_pairs_and_letters_by_their_class():
    # Three related languages that are made up for the test: each pair shares half of its letters.
    draw, sounds = random.Random(17), {"en": "abcdefgh", "de": "efghijkl", "nl": "ijklabcd", "es": "stuvwxyz"}
    texts = [(prose(draw, 60, letters), code) for code, letters in sounds.items() for _ in range(40)]
    model = language.LanguageModel.fit(*zip(*texts[::2]))
    assert [tuple(model.languages[k] for k in pair) for pair in model.pairs] == [("de", "en"), ("de", "nl"), ("en", "nl")]
    (part,) = text_blocks(pa.array([t for t, _ in texts[1::2]]), language.LETTERS)
    names, scores = model.predict(part)
    assert names == [code for _, code in texts[1::2]] and (scores > 0.5).all()
    odd = [None, "", "12 — 3", "€ 45", "🙂 !", "½ ²", "٣", "ж", "好", "x1", "É"]
    (part,) = text_blocks(pa.array(odd), language.LETTERS)
    assert [name != "und" for name in model.predict(part)[0]] == [any(map(str.isalpha, t or "")) for t in odd]


def test_documents_in_no_labelled_language_leave_the_corpus(spark, tmp_path):
    import corpus_pipeline
    draw = random.Random(3)
    # The letters of "nl" lie between those of its two relatives.
    sounds = {**SOUNDS, "nl": "abcdefkö"}
    clean = [(k, prose(draw, draw.randint(8, 60), sounds[code]), code) for k in range(300) for code in [[*sounds][k % 5]]]
    # Texts made up for the test: a language without labels, and letters at random.
    other = [(1000 + k, prose(draw, 60, "ghijmnprsw" if k % 2 else "abcdefghijklmnopqrstuvwxyz"), None) for k in range(60)]
    docs = spark.createDataFrame(clean + other, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300))


def test_quality_is_learned_and_holds_on_other_texts(spark):
    draw = random.Random(4)
    rows = [(k, prose(draw, 60) if k % 3 else " ".join(draw.choice("#$%") * 2 + w for w in prose(draw, 60).split()))
            for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(None, 1), (5, None)],
                                   "doc_id bigint, quality int")
    model = quality_model.fit_quality_model(table(spark, rows), labels, use=F.col("doc_id") < 150)
    scored = quality_model.score_quality(table(spark, rows[150:]), model).collect()
    assert sum((r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in scored) >= 145
    none = quality_model.fit_quality_model(table(spark, rows), labels.limit(0))
    assert all(0 <= r.quality_score <= 1 for r in quality_model.score_quality(table(spark, ODD), none).collect())


def test_rules_measure_texts_and_find_junk(spark):
    draw = random.Random(6)
    rows = ODD + [(40 + k, "\n".join(prose(draw, 60) for _ in range(3))) for k in range(80)]
    rows += [(200 + k, "spam and eggs\n" * 40) for k in range(8)] + [(300 + k, prose(draw, 150).upper()) for k in range(8)]
    measures = quality_rules.measure(table(spark, rows)).checkpoint()
    expected = Counter()
    for i, text in rows:
        text, seen, copies = text or "", set(), 0
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        for line in lines:
            copies += line in seen
            seen.add(line)
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for d in range(3)}
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered),
                 len(lines), len(re.findall("[A-Z]", text))] += 1
    assert rows_of(measures) == expected
    good = {r.doc_id for r in quality_rules.judge(measures).where("good_chance >= 0.5").collect()}
    assert good >= set(range(40, 120)) and not good & set(range(200, 400))
    assert quality_rules.judge(measures.limit(0)).count() == 0


def test_mix_meets_targets_with_whole_documents(spark):
    draw = random.Random(8)
    rows = [(k, prose(draw, draw.randint(0, 30)), draw.choice(["a", "b", "b", "b", None])) for k in range(300)]
    rows += [(1000, None, "tiny"), (1001, "x y", "tiny"), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sized = docs.withColumn("size", mixture.word_count(F.col("text")))
    mixed = mixture.mix_sources(sized, buckets=16).checkpoint()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed.collect():
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    assert target["tiny"] == 3 * sizes["tiny"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert rows_of(mixed) == rows_of(mixture.mix_sources(sized.repartition(7), buckets=16))
    largest, words = defaultdict(int), defaultdict(int)
    for r in mixed.collect():
        largest[r.source] = max(largest[r.source], r.size)
    # The documents have columns with names that the operator uses itself.
    clashing = docs.withColumns({c: F.lit("mine") for c in ("_key", "_times", "taken")})
    keyed = mixed.withColumn("key", F.xxhash64("doc_id", "text"))
    for r in mixture.apply_mixture(clashing, keyed, F.xxhash64("doc_id", "text")).collect():
        assert (r.doc_id, r.text, r.source) in rows and (r["_key"], r["_times"], r.taken) == ("mine",) * 3
        words[r.source] += len(WORD.findall(r.text))
    assert all(abs(words[s] - taken[s]) <= largest[s] / 2 for s in taken)
    assert mixture.mix_sources(sized.limit(0)).count() == 0


def test_shards_are_even_and_stay_put(spark):
    names = [f"s{k}" for k in range(10)]
    before = sharding.fill_table(names, 997)
    assert np.ptp(np.bincount(before)) <= 1
    after = sharding.fill_table(names[:-1], 997)
    assert (before[before < 9] != after[before < 9]).mean() < 0.2
    placed = sharding.assign_shards(table(spark, ODD), names).collect()
    assert len(placed) == len(ODD) and len({r.shard for r in placed if r.doc_id == 4}) == 1
    for names, slots in ((["a", "a"], 997), ([], 997), (["a"], 996)):
        with pytest.raises(ValueError):
            sharding.fill_table(names, slots)


def test_secrets_are_placed_and_copied_examples_told_apart(spark):
    # All credentials are made up for the test.
    shared, own = "AKIA" + "EXAMPLE0SAMPLE", "0123456789abcdef01"
    texts = [(1, f"é key {shared} end", "a"), (2, f"{shared}", "b"), (3, f"token: '{own}' {own}", "a"),
             (3, f"token: '{own}' {own}", "a"), (4, None, None), (5, "password=short secret = xxxxxxxxxxxxxxxx", None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    got = {(r.doc_id, r.kind, r.start, r.end, r.live) for r in secrets.find_secrets(docs).collect()}
    assert got == {(1, "access", 6, 24, False), (2, "access", 0, 18, False), (3, "assign", 0, 26, True),
                   (3, "hex", 8, 26, True), (3, "hex", 28, 46, True), (5, "assign", 15, 40, False)}
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_widely_copied_secrets_do_not_look_live(spark):
    # All credentials are made up for the test; one is pasted into many repositories of one owner.
    copied, own = "0123456789abcdef77", "0123456789abcdef99"
    docs = spark.createDataFrame([(k, f"use {copied} here", "a") for k in range(500)] + [(900, own, "a"), (901, own, "a")],
                                 "doc_id bigint, text string, source string")
    found = secrets.find_secrets(docs)
    assert {(r.repos, r.owners, r.live, r.value_sha256) for r in found.collect()} == {
        (500, 1, False, sha256(copied.encode()).hexdigest()), (2, 1, True, sha256(own.encode()).hexdigest())}


def test_parameters_may_have_any_name_and_schemas_repeat(spark):
    # Calls and tools are made up for the test.
    parameters = [("it's", "integer", True), ('a."b"', "string", True), ("no", "null", True), ("gone", "string", True)]
    calls = spark.createDataFrame([(1, 1, "a", "odd", json.dumps({"it's": "1", 'a."b"': "x", "no": None, "$": 1}), None)],
                                  "conv_id int, turn int, call_id string, tool string, arguments string, after_id string")
    schemas = spark.createDataFrame([("odd", parameters)] * 2,
                                    "tool string, parameters array<struct<name string, type string, required boolean>>")
    results = spark.createDataFrame([(1, 2, "a", "done")], "conv_id int, turn int, call_id string, content string")
    call, result = sorted(toolcalls.link_calls(calls, results, schemas).collect(), key=lambda r: r.step)
    assert call.problems == ["wrong type of it's", "missing gone", "unknown $"] and result.part == "result"


def test_calls_follow_what_they_build_on(spark):
    # Calls, tools and results are made up for the test.
    calls = spark.createDataFrame(
        [(1, 9, "a", "add", '{"y": 2.50, "x":1}', None), (1, 2, "b", "add", '{"x":1,"y":2}', "a"),
         (1, 1, "c", "add", '{"x":"1","z":0}', "b"), (1, 4, "d", "add", "[1]", "e"), (1, 5, "e", "gone", "{}", "d"),
         (1, 7, "b", "add", '{"x":8,"y":8}', "a"), (2, 1, "a", "add", None, "missing"), (2, 2, None, "add", "{}", None)],
        "conv_id int, turn int, call_id string, tool string, arguments string, after_id string")
    results = spark.createDataFrame([(1, 10, "a", "3.5"), (1, 3, "b", None), (1, 3, "nobody", "x")],
                                    "conv_id int, turn int, call_id string, content string")
    schemas = spark.createDataFrame([("add", [("x", "integer", True), ("y", "number", True)])],
                                    "tool string, parameters array<struct<name string, type string, required boolean>>")
    out = {(r.conv_id, r.call_id, r.part): r for r in toolcalls.link_calls(calls, results, schemas).collect()}
    assert {k: r.step for k, r in out.items()} == {
        (1, "a", "call"): 0, (1, "a", "result"): 1, (1, "b", "call"): 2, (1, "b", "result"): 3, (1, "c", "call"): 4,
        (1, "d", "call"): None, (1, "e", "call"): None, (2, "a", "call"): 0, (2, None, "call"): None}
    assert out[1, "a", "call"].json == '{"arguments":{"x":1,"y":2.5},"id":"a","tool":"add"}'
    assert out[1, "b", "result"].json == '{"content":null,"id":"b"}'
    assert out[1, "a", "call"].problems == out[1, "b", "call"].problems == []
    assert out[1, "c", "call"].problems == ["wrong type of x", "missing y", "unknown z", "no result"]
    assert out[1, "d", "call"].problems == ["arguments are no JSON object", "no result", "circular"]
    assert out[1, "e", "call"].problems == ["unknown tool", "no result", "circular"]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    import corpus_pipeline
    draw = random.Random(12)
    item = prose(draw, 30, SOUNDS["en"])
    rows = [(k, prose(draw, 70, SOUNDS[code]), code, f"src{k % 3}") for k in range(90) for code in [list(SOUNDS)[k % 4]]]
    rows += [(200, rows[0][1], "en", "src0"), (201, f"{rows[4][1][:60]} {item}", "en", "src1"), (202, "123", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language"] == {*range(90), 200, 201}
    assert kept["near copies"] == {*range(90), 201}
    assert kept["benchmark"] == set(range(90))
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert {r.doc_id for r in final.collect()} <= set(range(90))


def test_stages_leave_all_other_columns_alone(spark, tmp_path):
    import corpus_pipeline
    draw = random.Random(13)
    rows = [(k, prose(draw, 40, SOUNDS[code]), code, "src") for k in range(40) for code in [list(SOUNDS)[k % 4]]]
    own = ["weight", "target", "taken", "source_size", "size", "key", "_slot", "_key", "_lang", "_score", "_fit", "_size", "row"]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (50, "", None, "src")],
                                 "doc_id bigint, text string, lang string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")) for c in own})
    spark.createDataFrame([(1, prose(draw, 30))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == [*docs.columns, *(["shard"] if name == "shards" else [])]
        kept = found.collect()
        assert len(kept) >= 20
        assert all(r[c] == (None if r.doc_id is None else f"{c} of {r.doc_id}") for r in kept for c in own)
