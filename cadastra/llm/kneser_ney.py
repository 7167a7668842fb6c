"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Training counts neighbouring words over the whole corpus.  Pairs and words are known
by 64-bit hashes.  Tasks exchange packed arrays of them, dealt out by hash, so that a
frequent word never gathers in one task.  The model is a folder of sorted arrays, one
file per range of hashes, which scoring tasks map into memory and search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.columns import annotate
from cadastra.llm.files import make_folder, mapped_array, publish
from cadastra.llm.packed import add_up, by_shard, pack, unpack
from cadastra.llm.words import mix, slices, split
from cadastra.session import fresh_subdir

BEGIN, END = np.uint64(1), np.uint64(2)
#: Words between two rounds of counting within a task.
COUNTED = 4_000_000
#: What is kept for each word: its count, the different words before it, and how many
#: different words follow it once, twice and more often.
FIELDS = 5
ROWS = "shard int, packed binary, seen array<bigint>"


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word and text end, the hash before it, and the texts' bounds."""
    words = split(texts, lower=True)
    own = np.insert(words.hashes(), words.first[1:], END)
    bounds = words.first + np.arange(len(words.first))
    before = np.roll(own, 1)
    before[bounds[:-1]] = BEGIN
    return own, before, bounds


def _row(shard: int, packed: bytes, seen: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([packed], pa.binary()), pa.array([seen], pa.list_(pa.int64()))],
        ["shard", "packed", "seen"])


def frequencies(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _count_pairs(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def emit() -> Iterator[pa.RecordBatch]:
            before, word = (np.concatenate(x) for x in zip(*held))
            keys = pair_keys(before, word)
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            times = np.diff(np.append(first, len(keys))).astype(np.uint32)
            before, word = before[order[first]], word[order[first]]
            for shard, own in by_shard(keys[first], bits):
                yield _row(shard, pack(before[own], word[own], times[own]), [])

        for batch in batches:
            for _, texts in slices(batch.column(0)):
                word, before, _ = tokens(texts)
                held.append((before, word))
                size += len(word)
                if size > COUNTED:
                    yield from emit()
                    held.clear()
                    size = 0
        if held:
            yield from emit()
    return count


def _merge_pairs(folder: str, bits: int):
    def merge(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        before, word, times = (np.concatenate(x) for x in zip(
            *(unpack(x.as_py(), np.uint64, np.uint32) for x in group["packed"])))
        keys = pair_keys(before, word)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        times = np.add.reduceat(times[order], first).astype(np.uint32)
        before, word = before[order[first]], word[order[first]]
        publish(f"{folder}/pairs-{shard}", keys[first])
        narrow = times.astype(np.min_scalar_type(int(times.max())))
        publish(f"{folder}/pair-counts-{shard}", narrow)
        as_word, as_before = np.zeros((2, len(times), FIELDS), np.uint32)
        as_word[:, 0], as_word[:, 1] = times, 1
        as_before[np.arange(len(times)), 1 + np.minimum(times, 3)] = 1
        words, stats = add_up(np.concatenate([word, before]), np.concatenate([as_word, as_before]))
        rows = [_row(k, pack(words[own], *stats[own].astype(np.uint32).T), []) for k, own in by_shard(words, bits)]
        rows[0] = rows[0].set_column(2, "seen", pa.array([frequencies(times)], pa.list_(pa.int64())))
        return pa.Table.from_batches(rows)
    return merge


def _merge_words(folder: str):
    def merge(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        parts = [unpack(x.as_py(), *[np.uint32] * FIELDS) for x in group["packed"]]
        words = np.concatenate([p[0] for p in parts])
        words, stats = add_up(words, np.concatenate([np.stack(p[1:], axis=1) for p in parts]))
        stats = stats.astype(np.uint32)
        publish(f"{folder}/words-{shard}", words)
        publish(f"{folder}/word-counts-{shard}", stats)
        pairs = np.sum([x or [0] * 4 for x in group["seen"].to_pylist()], axis=0)
        seen = stats[:, 0] > 0
        totals = [*pairs, *frequencies(stats[seen, 1]), stats[:, 0].sum(dtype=np.int64),
                  seen.sum(), stats[:, 1].sum(dtype=np.int64), (stats[:, 1] > 2).sum()]
        return pa.Table.from_batches([_row(shard, b"", [int(x) for x in totals])])
    return merge


def discounts(counts: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1 to 4."""
    one, two, three, four = (max(x, 1e-9) for x in counts)
    y = one / (one + 2 * two)
    found = [1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
    usual = [0.5, 1.0, 1.5]  # for corpora so small that a class is empty or out of line
    return np.array([0.0, *(x if min(counts) > 0 and 0 < x < k else u for x, k, u in zip(found, (1, 2, 3), usual))])


@dataclass
class PairModel:
    """A trained model: its folder of arrays and the totals over them."""

    folder: str
    bits: int
    totals: list[int]
    filled: list[int] = field(default_factory=list)

    def __post_init__(self):
        self.pair_off, self.word_off = discounts(self.totals[:4]), discounts(self.totals[4:8])
        self.tokens, self.vocabulary, self.pairs, more = self.totals[8:]
        spare = float(self.word_off[1:] @ [self.totals[4], self.totals[5], more]) / max(1, self.pairs)
        self.unseen = (spare if self.pairs else 1.0) / (self.vocabulary + 1)

    def look_up(self, name: str, counts: str, keys: np.ndarray, width: int) -> np.ndarray:
        """The stored numbers of each key, zeros where the model doesn't have it.  ``keys`` ascend."""
        out = np.zeros((len(keys), width), np.uint32)
        for shard, own in by_shard(keys, self.bits):
            if shard in self.filled:
                there = mapped_array(f"{self.folder}/{name}-{shard}", np.uint64)
                at = np.searchsorted(there, keys[own]).clip(max=len(there) - 1)
                hit = there[at] == keys[own]
                stored = mapped_array(f"{self.folder}/{counts}-{shard}", np.uint8)
                stored = stored.view(f"u{len(stored) // width // len(there)}").reshape(-1, width)
                out[own][hit] = stored[at[hit]]
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probabilities by word counts and by the model."""
        word, before, bounds = tokens(texts)
        distinct, place = np.unique(np.concatenate([word, before]), return_inverse=True)
        stats = self.look_up("words", "word-counts", distinct, FIELDS).astype(np.float64)
        stats[np.searchsorted(distinct, BEGIN), 0] = stats[np.searchsorted(distinct, END), 0]
        own, context = place[:len(word)], place[len(word):]
        keys, pair = np.unique(pair_keys(before, word), return_inverse=True)
        times = self.look_up("pairs", "pair-counts", keys, 1)[:, 0].astype(np.float64)

        def less(counts: np.ndarray, off: np.ndarray) -> np.ndarray:
            return np.maximum(counts - off[np.minimum(counts, 3).astype(int)], 0)

        low = less(stats[:, 1], self.word_off) / max(1, self.pairs) + self.unseen
        total = np.maximum(stats[:, 0], 1)
        rest = np.where(stats[:, 2:].any(axis=1), stats[:, 2:] @ self.pair_off[1:] / total, 1)
        high = less(times, self.pair_off)[pair] / total[context] + rest[context] * low[own]
        base = np.log10((stats[:, 0] + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, bounds[:-1])

        return {"n_tokens": np.diff(bounds), "n_known": by_text((stats[own, 0] > 0).astype(np.int64)),
                "base_score": by_text(base[own]), "score": by_text(np.log10(high))}


def train(documents: DataFrame, text: str = "text", folder: str | None = None) -> PairModel:
    """Count the whole corpus and write the model to a new folder that all executors can read.

    Words are what stands between ASCII white space, with A-Z in lower case; each text ends
    with one more token.  A null text is empty.  An empty table gives a model that finds
    all words equally unlikely.
    """
    spark = documents.sparkSession
    folder = folder or fresh_subdir(spark, "pair-model")
    make_folder(folder)
    bits = (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    rows = (documents.select(F.col(text)).mapInArrow(_count_pairs(bits), ROWS)
            .groupBy("shard").applyInArrow(_merge_pairs(folder, bits), ROWS)
            .groupBy("shard").applyInArrow(_merge_words(folder), ROWS).select("shard", "seen").collect())
    totals = np.sum([r["seen"] for r in rows], axis=0).tolist() if rows else [0] * 12
    return PairModel(folder, bits, totals, sorted(r["shard"] for r in rows))


def score_texts(documents: DataFrame, model: PairModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every whole text:
    its tokens, those the training texts have, and its log10 probability by single words and
    by the model.  All rows and other columns stay; columns with these names are replaced."""
    added = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    return annotate(documents, text, added, model.score, 16 << 20)
