"""A quality classifier over learned vectors of words and character n-grams.

Each hashed word and character trigram has a vector; a document is the mean
of its features' vectors, and a softmax layer turns that into the chance of
each class.  Vectors and layer are learned together by stochastic gradient
descent.  With two classes, a feature's vector then only matters by how far
it moves the score, so scoring needs one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.grams import character_grams, mean_scores, word_buckets
from pulsegrid.llm.words import text_blocks

BITS = 16
DIMENSIONS = 8


def _features(part) -> list[tuple[np.ndarray, np.ndarray]]:
    """Words, trigrams, and one feature for all words that repeat the last one.

    A mean forgets the order of words, so only that last feature can tell
    stuttering text from other uses of the same words.
    """
    row, bucket = character_grams(part, 3, BITS)
    word_row, word = word_buckets(part, BITS)
    again = word_row[1:][(word[1:] == word[:-1]) & (word_row[1:] == word_row[:-1])]
    return [(word_row, word), (row, bucket + (1 << BITS)), (again, np.full(len(again), 2 << BITS))]


@dataclass
class QualityModel:
    """How far each feature moves the log-odds of the good class, and their start."""

    moves: np.ndarray
    start: float

    @classmethod
    def fit(cls, texts: list[str], good: list[int], rounds: int = 8, rate: float = 2.0) -> QualityModel:
        """Learn from texts and their labels, 1 for good and 0 for bad."""
        docs = []
        for part in text_blocks(pa.array(texts, pa.string())):
            row, bucket = (np.concatenate(x) for x in zip(*_features(part)))
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(part.rows + 1))
            for r in range(part.rows):
                seen, count = np.unique(bucket[order[cuts[r]:cuts[r + 1]]], return_counts=True)
                docs.append((seen, (count / max(count.sum(), 1)).astype(np.float32)[:, None],
                             int(good[part.first + r])))
        draw = np.random.default_rng(11)
        vectors = draw.normal(0, 1 / DIMENSIONS, ((2 << BITS) + 1, DIMENSIONS)).astype(np.float32)
        layer = np.zeros((DIMENSIONS, 2), dtype=np.float32)
        bias = np.zeros(2, dtype=np.float32)
        steps, step = rounds * len(docs), 0
        for _ in range(rounds):
            for k in draw.permutation(len(docs)):
                seen, share, label = docs[k]
                now = np.float32(rate * (1 - step / steps))
                mean = (vectors[seen] * share).sum(axis=0)
                odds = mean @ layer + bias
                error = np.exp(odds - odds.max())
                error /= error.sum()
                error[label] -= 1
                back = layer @ error
                layer -= now * np.outer(mean, error)
                bias -= now * np.float32(0.1) * error
                vectors[seen] -= now * len(seen) ** 0.5 * share * back
                step += 1
        return cls((vectors @ (layer[:, 1] - layer[:, 0]))[:, None].astype(np.float64), float(bias[1] - bias[0]))

    def score(self, part) -> np.ndarray:
        """The chance, from 0 to 1, that each row of a block is good."""
        odds = mean_scores(_features(part), self.moves, part.rows)[:, 0] + self.start
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, use: Column | None = None, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality", sample: int = 4000,
                      longest: int = 1 << 15) -> QualityModel:
    """Learn from at most `sample` labelled documents, the same on each run.

    `use`, a condition on the id column, keeps rows out of the training.
    Texts longer than `longest` bytes are not learned from, which bounds
    what the driver holds, nor are null texts and labels.  Without any
    label every document scores one half.
    """
    known = labels.select(id_col, F.col(label_col).alias("good")).dropna()
    if use is not None:
        known = known.where(use)
    texts = docs.select(id_col, F.col(text_col).alias("body")).where(F.octet_length("body") <= longest)
    # The draw precedes the join: only its few ids meet the texts.
    drawn = known.withColumn("draw", F.xxhash64(id_col, "good")).orderBy("draw", id_col).limit(sample)
    rows = texts.join(F.broadcast(drawn), id_col).orderBy("draw", "body").limit(sample).collect()
    return QualityModel.fit([r["body"] for r in rows], [r["good"] for r in rows])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  out_col: str = "quality_score") -> DataFrame:
    """The documents, all columns unchanged, with a score of each whole text.

    An empty or null text gets the score of a document without features.  A
    column that already has the new name is replaced.
    """
    docs = docs.drop(out_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(part) for part in text_blocks(batch.column(text_col), block_bytes=1 << 18)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))],
                                             [*batch.schema.names, out_col])

    return docs.mapInArrow(scored, docs.withColumn(out_col, F.lit(0.0)).schema)
