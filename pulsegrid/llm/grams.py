"""Hashed word and character features of texts, and linear scores over them."""

from __future__ import annotations

import numpy as np

from pulsegrid.llm.words import SPACE, Words


def character_grams(part: Words, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every run of n bytes within a word and its borders.

    A border is the single space that stands for the separators around a
    word, so " ab" is a feature of words that begin with "ab".
    """
    data, ends = part.joined()
    data = np.append(np.full(1, SPACE, dtype=np.uint8), data)
    last = len(data) - n + 1
    if last <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    gram = np.full(last, n, dtype=np.uint64)
    inner = np.ones(last, dtype=bool)
    for k in range(n):
        gram = (gram << np.uint64(8)) | data[k:k + last]
        if 0 < k < n - 1:
            inner &= data[k:k + last] != SPACE
    at = np.flatnonzero(inner) if n > 2 else np.arange(last)
    row = np.searchsorted(ends, at, side="right")
    on = row < part.rows
    return row[on], _bucket(gram[at[on]], bits)


def word_buckets(part: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word."""
    return part.row, _bucket(part.hashes(), bits)


def _bucket(values: np.ndarray, bits: int) -> np.ndarray:
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def mean_scores(features: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, rows: int) -> np.ndarray:
    """Each row's mean over its features of their weights, one column per score."""
    total = np.zeros((rows, weights.shape[1]))
    count = np.zeros(rows)
    for row, bucket in features:
        count += np.bincount(row, minlength=rows)
        for k in range(weights.shape[1]):
            total[:, k] += np.bincount(row, weights=weights[:, k][bucket], minlength=rows)
    return total / np.maximum(count, 1)[:, None]


def counts_matrix(features: list[tuple[np.ndarray, np.ndarray]], size: int, rows: int) -> np.ndarray:
    """Each row's shares of its features, as a dense matrix."""
    out = np.zeros((rows, size), dtype=np.float32)
    for row, bucket in features:
        out += np.bincount(row * size + bucket, minlength=rows * size).reshape(rows, size)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)
