"""Token ids of documents in seekable Zstandard files.

A file is a row of independent frames.  Each frame holds the ids of whole
documents, as little-endian unsigned 32-bit integers, under a checksum of its
own; a document longer than a frame has one to itself.  Then come an index of
the documents and a seek table (the public "seekable format", so that any
Zstandard tool can also unpack a whole file).  A reader finds a document in
the index, its frame in the seek table, and unpacks that frame alone.

Documents are dealt to tasks by ranges of their ids, so files in order hold
the documents in order.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.llm.words import text_blocks

#: Raw bytes of ids after which a frame ends, and ids after which a file ends.
FRAME_BYTES = 1 << 18
FILE_IDS = 1 << 24
#: Bytes of text encoded at a time, and distinct words a worker remembers.
BLOCK_BYTES = 1 << 23
MEMO_WORDS = 1 << 20
#: Distinct words encoded in one text, and texts encoded at a time.
JOINED_WORDS, JOINED_TEXTS = 256, 64
#: Stands between joined words; its id tells where the next word starts.
MARK = "~"
# Numbers of the seekable format: skippable frames, the seek table and its end.
INDEX_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
# A missing id has no value in the index, only a mark.
_DOCUMENT = np.dtype([("id", "<i8"), ("known", "u1"), ("ids", "<u4"), ("frame", "<u4")])
_END_OF_FILE = struct.pack("<I", END_MAGIC)


@lru_cache(maxsize=4)
def _tokenizer(source: str) -> Tokenizer:
    return Tokenizer.from_str(source)


class WordEncoder:
    """Ids of texts whose words a tokenizer encodes one by one, each distinct word once."""

    def __init__(self, tokenizer: Tokenizer, memo_words: int = MEMO_WORDS):
        self.tokenizer, self.memo_words = tokenizer, memo_words
        self.mark = tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)    # hashes of known words, ascending
        self.first = np.empty(0, dtype=np.int64)    # where the word's ids start
        self.count = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, how many each word has).  Joined words cost half as much as single ones."""
        ids, counts = [np.empty(0, dtype=np.uint32)], [np.empty(0, dtype=np.int64)]
        encode = lambda texts: [np.array(e.ids, dtype=np.uint32) for e in
                                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        groups = [words[k:k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        for first in range(0, len(groups), JOINED_TEXTS):
            some = groups[first:first + JOINED_TEXTS]
            for own, found in zip(some, encode([f" {MARK} ".encode().join(group).decode() for group in some])):
                marks = np.flatnonzero(found == self.mark[0])
                if len(self.mark) == 1 and len(marks) == len(own) - 1:
                    ids.append(np.delete(found, marks))
                    counts.append(np.diff(marks, prepend=-1, append=len(found)) - 1)
                else:  # a word holds the mark itself
                    single = encode([word.decode() for word in own])
                    ids += single
                    counts.append(np.array([len(x) for x in single]))
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        flat, count = self._encode_words(words)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, flat])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.count = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.first, first), (self.count, count)))

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, how many each text has) of consecutive texts, in blocks."""
        for part in text_blocks(column, block_bytes=BLOCK_BYTES):
            # A hash table finds the distinct words several times faster than sorting them all.
            found = pa.array(part.hashes()).dictionary_encode()
            keys, word = found.dictionary.to_numpy(), found.indices.to_numpy()
            if len(self.keys) > self.memo_words:
                self._forget()
            new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
            if len(new):
                new = new[np.argsort(keys[new])]
                place = np.empty(len(keys), dtype=np.int64)
                place[word[::-1]] = np.arange(len(word))[::-1]  # the first of equal words is written last
                raw = part.raw.tobytes()
                at = place[new]
                self._learn(keys[new], [raw[a:b] for a, b in zip(part.starts[at].tolist(), part.ends[at].tolist())])
            known = np.searchsorted(self.keys, keys)[word]
            count = self.count[known]
            after = np.cumsum(count)
            take = np.repeat(self.first[known] - (after - count), count) + np.arange(count.sum())
            yield self.ids[take], np.diff(np.concatenate([[0], after])[part.bounds])


@lru_cache(maxsize=1)
def shared_encoder(source: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(_tokenizer(source))


def encode_whole(tokenizer: Tokenizer, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, how many each text has), each text encoded as a whole."""
    for first in range(0, len(column), 64):
        found = [np.array(e.ids, dtype=np.uint32) for e in tokenizer.encode_batch_fast(
            [x or "" for x in column[first:first + 64].to_pylist()], add_special_tokens=False)]
        yield np.concatenate(found), np.array([len(x) for x in found])


class FileBuilder:
    """Packs documents into the bytes of one file."""

    def __init__(self, frame_bytes: int = FRAME_BYTES, level: int = 3):
        self.frame_bytes = frame_bytes
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.frames: list[bytes] = []
        self.entries: list[tuple[int, int, int]] = []
        self.documents: list[np.ndarray] = []
        self.open: list[np.ndarray] = []
        self.open_bytes = self.ids = 0

    def add(self, doc_id: np.ndarray, known: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add documents whose ids follow each other in `ids`."""
        documents = np.zeros(len(counts), dtype=_DOCUMENT)
        documents["id"], documents["known"], documents["ids"] = doc_id, known, counts
        ends = np.cumsum(counts)
        first = 0
        while first < len(counts):
            done = int(ends[first - 1]) if first else 0
            room = done + max(0, self.frame_bytes - self.open_bytes) // 4
            last = int(np.searchsorted(ends, room, side="right"))
            if last == first:
                if self.open_bytes:
                    self._end_frame()
                    continue
                last = first + 1
            documents["frame"][first:last] = len(self.frames)
            self.open.append(ids[done:int(ends[last - 1])])
            self.open_bytes += self.open[-1].nbytes
            first = last
        self.ids += int(ends[-1]) if len(ends) else 0
        self.documents.append(documents)

    def _end_frame(self) -> None:
        raw = np.concatenate(self.open).astype("<u4").tobytes()
        self.frames.append(self.packer.compress(raw))
        self.entries.append((len(self.frames[-1]), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.open, self.open_bytes = [], 0

    def finish(self, *place: int) -> bytes:
        """The file; `place` are the two numbers that put files in order."""
        if self.open:
            self._end_frame()
        index = struct.pack("<QQ", *place) + self.packer.compress(np.concatenate(self.documents).tobytes())
        self.frames.append(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.entries.append((len(self.frames[-1]), 0, 0))
        table = np.array(self.entries, dtype=_ENTRY).tobytes() + struct.pack("<IB", len(self.entries), _HAS_CHECKSUMS)
        size = len(table) + len(_END_OF_FILE)
        return b"".join([*self.frames, struct.pack("<II", TABLE_MAGIC, size), table, _END_OF_FILE])


class TokenFile:
    """Reads documents out of a file through `read(start, end)`, which returns bytes.

    Only the seek table, the index and the frames asked for are read.  A
    damaged frame raises ValueError.
    """

    def __init__(self, read: Callable[[int, int], bytes], size: int):
        self.read = read
        count, _, magic = struct.unpack("<IBI", read(size - 9, size))
        if magic != END_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table = size - 9 - count * _ENTRY.itemsize
        self.entries = np.frombuffer(read(table, size - 9), dtype=_ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        index = read(int(self.offsets[-2]) + 8, int(self.offsets[-1]))
        self.place = struct.unpack("<QQ", index[:16])
        self.documents = np.frombuffer(zstandard.decompress(index[16:]), dtype=_DOCUMENT)
        #: How many ids of the file lie before each document.
        self.starts = np.cumsum(self.documents["ids"], dtype=np.int64) - self.documents["ids"]

    def frame(self, number: int) -> bytes:
        """The ids of all documents of a frame, checked."""
        try:
            raw = zstandard.decompress(self.read(int(self.offsets[number]), int(self.offsets[number + 1])))
        except zstandard.ZstdError as e:
            raise ValueError(f"frame {number} is damaged") from e
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.entries["checksum"][number]:
            raise ValueError(f"frame {number} does not match its checksum")
        return raw

    def select(self, doc_ids: Collection[int] | None = None) -> Iterator[tuple[int, bytes]]:
        """(number in the file, ids) of the documents with these ids, or of all."""
        wanted = np.ones(len(self.documents), dtype=bool) if doc_ids is None else (
            np.isin(self.documents["id"], np.array(list(doc_ids), dtype=np.int64)) & (self.documents["known"] == 1))
        frames = self.documents["frame"]
        held, raw = -1, b""
        for k in np.flatnonzero(wanted).tolist():
            if frames[k] != held:
                held = int(frames[k])
                raw = self.frame(held)
                first = self.starts[np.searchsorted(frames, held)]
            at = 4 * int(self.starts[k] - first)
            yield k, raw[at:at + 4 * int(self.documents["ids"][k])]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", words_apart: bool = False, file_ids: int = FILE_IDS,
                      frame_bytes: int = FRAME_BYTES) -> None:
    """Encode every whole text and write the ids to a new folder, in ascending order of document ids.

    Each document ends with `end_id`; a null or empty text has this one only.
    Rows that share an id stay apart, and those without one come first.
    `words_apart` says that the tokenizer drops ASCII white space and never
    joins what stands on both sides of it; each distinct word is then encoded
    once.  The tokenizer's file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        encoder = shared_encoder(source.value)
        part, number, builder = TaskContext.get().partitionId(), 0, FileBuilder(frame_bytes)
        as_row = lambda data: pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["file"])
        for batch in batches:
            first, ids_of = 0, batch.column(0)
            encoded = encoder.encode(batch.column(1)) if words_apart else encode_whole(tokenizer, batch.column(1))
            for ids, counts in encoded:
                # Every document gets one place more, for its end.
                ended = np.full(len(ids) + len(counts), end_id, dtype=np.uint32)
                ended[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
                own = ids_of.slice(first, len(counts))
                builder.add(own.fill_null(0).to_numpy(), own.is_valid().to_numpy(zero_copy_only=False), ended, counts + 1)
                first += len(counts)
                if builder.ids >= file_ids:
                    yield as_row(builder.finish(part, number))
                    number, builder = number + 1, FileBuilder(frame_bytes)
        if builder.documents:
            yield as_row(builder.finish(part, number))

    order = [F.col("_id").asc_nulls_first(), F.xxhash64("_text")]
    ranged = (docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
              .repartitionByRange(*order).sortWithinPartitions(*order))
    files = ranged.mapInArrow(pack, "file binary")
    # Written as texts of one line each: the mark that ends a file is the end of its line.
    (files.select(F.substring("file", F.lit(1), F.length("file") - len(_END_OF_FILE)).cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", _END_OF_FILE.decode("latin-1")).text(folder))


def read_token_files(spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """(doc_id, file_part, file_number, start_in_file, n_ids, ids) of all documents, or of some.

    `ids` are the little-endian unsigned 32-bit ids; only frames with
    requested documents are unpacked.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = memoryview(content.as_buffer())
                file = TokenFile(lambda a, b: data[a:b], len(data))
                held: list[tuple[int, bytes]] = []
                size = 0
                for k, ids in file.select(doc_ids):
                    held.append((k, ids))
                    size += len(ids)
                    if size >= BLOCK_BYTES:
                        yield _rows(file, held)
                        held, size = [], 0
                if held:
                    yield _rows(file, held)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(unpack, "doc_id bigint, file_part bigint, file_number bigint, "
                                                      "start_in_file bigint, n_ids bigint, ids binary")


def _rows(file: TokenFile, held: list[tuple[int, bytes]]) -> pa.RecordBatch:
    at = np.array([k for k, _ in held])
    documents = file.documents[at]
    part, number = (np.full(len(at), x, dtype=np.int64) for x in file.place)
    return pa.RecordBatch.from_arrays(
        [pa.array(documents["id"], mask=documents["known"] == 0), pa.array(part), pa.array(number),
         pa.array(file.starts[at]), pa.array(documents["ids"].astype(np.int64)), pa.array([x for _, x in held], pa.binary())],
        ["doc_id", "file_part", "file_number", "start_in_file", "n_ids", "ids"])


def with_starts(rows: DataFrame) -> DataFrame:
    """Add `start`, the number of ids in front of each document, to all rows of a folder.

    Sums run over files, of which each task wrote few, not over documents.
    """
    files = rows.groupBy("file_part", "file_number").agg(F.sum("n_ids").alias("_ids")).checkpoint()
    earlier = lambda window: F.coalesce(F.sum("_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (files.groupBy("file_part").agg(F.sum("_ids").alias("_ids"))
             .select("file_part", earlier(Window.orderBy("file_part")).alias("_parts")))
    within = earlier(Window.partitionBy("file_part").orderBy("file_number"))
    before = (files.withColumn("_files", within).join(parts, "file_part")
              .select("file_part", "file_number", (F.col("_parts") + F.col("_files")).alias("_before")))
    return (rows.join(before, ["file_part", "file_number"])
            .withColumn("start", F.col("_before") + F.col("start_in_file")).drop("_before"))
