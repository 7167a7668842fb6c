"""Quality rules for texts: plain counts, and bands for how well a text compresses.

Prose compresses by a factor that depends mostly on its length.  Repetitive text
compresses far better, encoded or random data far worse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import WHITE_SPACE, byte_set, slices, split, utf8

#: From a text's length in bytes on: least and greatest ratio of its size to its compressed size.  The least ratios lie
#: between random base64 words and prose; below 112 bytes neither compresses, so nothing tells them apart.
BANDS = {0: (0.0, 2.0), 64: (0.0, 3.0), 112: (0.935, 3.0), 128: (0.99, 3.0), 192: (1.1, 3.0), 256: (1.17, 3.0), 384: (1.24, 3.0),
         512: (1.32, 3.6), 768: (1.36, 3.6), 1024: (1.4, 3.6), 2048: (1.4, 4.2), 16384: (1.5, 5.0)}
CHUNK = 4096
CHUNK_BAND = (1.4, 4.5)
#: Greatest share of a text's whole chunks that may lie outside their band.
OUTSIDE = 0.25
SYMBOLS = byte_set(b"#*$%&|<>")
LINE_BREAK = byte_set(b"\n")
COLUMNS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
           "n_repeat_words": "bigint", "ratio": "double", "chunks_outside": "double", "in_band": "boolean"}


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, its lines holding a word that equal an earlier line."""
    lines = split(texts, LINE_BREAK)
    wordy = pc.match_substring_regex(lines.distinct, r"[^ \t\n\v\f\r]").to_numpy(zero_copy_only=False)
    keep = wordy[lines.index]
    text, line = lines.text[keep], lines.index[keep].astype(np.int64)
    again = pd.Series(text * max(1, len(lines.distinct)) + line).duplicated().to_numpy()
    return np.bincount(text[again], minlength=len(texts))


def repeated_words(first: np.ndarray, index: np.ndarray, size: int = 5) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that occur at least twice in it."""
    run, words = index.astype(np.int64), len(index)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if words < size:
        return np.zeros(len(first) - 1, np.int64)
    for k in range(1, size):  # number the runs of k + 1 words by those of k words and the next word
        run = pd.factorize(run[:words - k] * (int(index.max()) + 1) + index[k:])[0].astype(np.int64)
    whole = text[:words - size + 1] == text[size - 1:]
    run = pd.factorize(run[whole] * len(first) + text[:len(whole)][whole])[0]
    starts = np.flatnonzero(whole)[np.bincount(run)[run] > 1]
    steps = np.bincount(starts, minlength=words + 1) - np.bincount(starts + size, minlength=words + 1)
    return np.bincount(text[np.cumsum(steps)[:words] > 0], minlength=len(first) - 1)


def compression(data: memoryview, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """A text's ratio, the share of its whole chunks outside their band, and whether both are within limits."""
    if not len(data):
        return 0.0, 0.0, False
    ratio = len(data) / len(compressor.compress(data))
    chunks = [CHUNK / len(compressor.compress(data[at:at + CHUNK])) for at in range(0, len(data) - CHUNK + 1, CHUNK)]
    outside = sum(not CHUNK_BAND[0] <= x <= CHUNK_BAND[1] for x in chunks) / max(1, len(chunks))
    low, high = BANDS[max(x for x in BANDS if x <= len(data))]
    return ratio, outside, low <= ratio <= high and outside <= OUTSIDE


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``COLUMNS`` for a large-string column without nulls."""
    data, bounds = utf8(texts)
    words = split(texts)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    compressor, view = zstandard.ZstdCompressor(level=3), memoryview(data)
    ratio, outside, fine = zip(*(compression(view[a:b], compressor) for a, b in zip(bounds, bounds[1:])))
    return {
        "n_words": np.diff(words.first), "word_chars": count(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": count(SYMBOLS[data]), "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(words.first, words.index),
        "ratio": np.array(ratio), "chunks_outside": np.array(outside), "in_band": np.array(fine)}


def _measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column(1)):
            found = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(texts)), *(pa.array(found[c]) for c in COLUMNS)], ["key", *COLUMNS])


def judge_texts(documents: DataFrame, key: str = "doc_id", text: str = "text",
                min_words: int = 10, max_repeated: float = 0.2) -> DataFrame:
    """Measure every whole text and decide which to keep.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than the
    share ``max_repeated`` of their words in repeated runs of five; ``kept`` are those
    that pass and also compress within the bands for their length.  A null text counts
    as one without words, so it isn't kept.  Rows are judged one by one: equal rows and
    equal keys stay, other columns are dropped, an empty table gives an empty one.
    """
    own = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {own.schema['key'].dataType.simpleString()}, " + ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (own.mapInArrow(_measure_all, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("in_band")).drop("in_band").withColumnRenamed("key", key))
