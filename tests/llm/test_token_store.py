"""Token files: exact round trips, single documents and damage."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.llm.token_store import FileBuilder, TokenFile, read_token_files, shared_encoder, with_starts, write_token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Odd texts are made up for the test; some hold the sign that joins words and the end marker's name.
TEXTS = [None, "", " \t\n", "one", "one ~ two~ ~", "<|endoftext|> x<|endoftext|>y", "é é ́x", "ΑΣ Σ ΑΣ", "İi  ß",
         "don't 's 12 ½ ٣", "a\x00b \x1c \x85   c d", "好的 🙂👍🏽", "z" * 5000, "w " * 30_000]


def file_of(counts, frame_bytes=64):
    ids = np.arange(sum(counts), dtype=np.uint32)
    builder = FileBuilder(frame_bytes)
    builder.add(np.arange(len(counts)), np.ones(len(counts), dtype=bool), ids, np.array(counts))
    return ids, builder.finish(3, 4)


def test_files_unpack_whole_and_by_document():
    ids, data = file_of([5, 1, 40, 0, 16, 2, 2])
    assert np.frombuffer(b"".join(zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(data)
                                  for _ in [0]), dtype="<u4").tolist() == ids.tolist()
    asked = []
    file = TokenFile(lambda a, b: asked.append((a, b)) or data[a:b], len(data))
    assert file.place == (3, 4) and file.starts.tolist() == [0, 5, 6, 46, 46, 62, 64]
    asked.clear()
    assert [np.frombuffer(x, dtype="<u4").tolist() for _, x in file.select([2])] == [list(range(6, 46))]
    # The long document has a frame to itself, and nothing else is read.
    assert len(asked) == 1 and asked[0][1] - asked[0][0] < len(data) / 2


def test_damage_is_noticed():
    # A byte of the first frame is changed on purpose.
    _, data = file_of([10, 10])
    broken = data[:12] + bytes([data[12] ^ 1]) + data[13:]
    with pytest.raises(ValueError, match="frame 0"):
        list(TokenFile(lambda a, b: broken[a:b], len(broken)).select())
    with pytest.raises(ValueError, match="seek table"):
        TokenFile(lambda a, b: data[a:b], len(data) - 1)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the folder of tokenizers")
@pytest.mark.parametrize("words_apart", [True, False])
def test_every_document_comes_back_in_order(spark, tmp_path, words_apart):
    draw = random.Random(4)
    texts = TEXTS + [" ".join("".join(draw.choices("abé'~7", k=draw.randrange(1, 9))) for _ in range(300)) for _ in range(20)]
    rows = [(k * 3, text, "clash") for k, text in enumerate(texts)] + [(None, "no id", None), (6, "again", None)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(4)
    write_token_files(docs, f"{tmp_path}/out", VOCABULARY, end_id=2, words_apart=words_apart, file_ids=4000, frame_bytes=4096)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    encode = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    found = with_starts(read_token_files(spark, f"{tmp_path}/out")).orderBy("start").collect()
    listed = [(r.doc_id, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in found]
    assert Counter((i, tuple(x)) for i, x in listed) == Counter((i, tuple(encode(text))) for i, text, _ in rows)
    assert [i for i, _ in listed] == sorted((i for i, *_ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(len(x) for _, x in listed[:-1])]).tolist()
    some = read_token_files(spark, f"{tmp_path}/out", [6, 39, 1])
    assert Counter(r.doc_id for r in some.select("doc_id").collect()) == {6: 2, 39: 1}


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the folder of tokenizers")
def test_an_empty_table_gives_no_rows(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{tmp_path}/none", VOCABULARY, end_id=2)
    assert with_starts(read_token_files(spark, f"{tmp_path}/none")).where(F.lit(True)).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the folder of tokenizers")
def test_a_worker_encodes_a_word_once_for_all_its_tasks():
    with open(VOCABULARY, encoding="utf-8") as file:
        source = file.read()
    tokenizer = Tokenizer.from_str(source)
    texts = ["two one two ~", "one  three"]
    for text in texts:  # each as by a task of its own
        encoder = shared_encoder(source)
        learned = len(encoder.keys)
        (ids, _), = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.keys) == learned + 1
