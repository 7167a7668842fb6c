"""The languages that each text is written in.

Counts of letter trigrams give every word a likelihood in each known language.
Expectation-maximisation then finds each text's mixture of languages, and a penalty
for every further language decides how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.columns import annotate
from cadastra.llm.words import NOT_LETTERS, Words, mix, slices, split, utf8

BUCKETS = 1 << 16
#: Steps of expectation-maximisation for each number of languages.
STEPS = 8
#: A text may have any number of languages; no more are tried after so many that didn't improve its likelihood.
PATIENCE = 2
UNKNOWN = "und"
#: With less evidence a text is in no known language.  Below 0, so that a few rare words aren't enough.
EVIDENCE = -10.0


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each trigram of bytes in the different words, their edges included,
    and the word that each belongs to."""
    data, bounds = utf8(words.distinct)
    lengths = np.diff(bounds)
    padded = np.zeros(len(data) + 2 * len(lengths), np.uint8)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    padded[np.arange(len(data)) + 2 * owner + 1] = data
    code = padded.astype(np.uint64)
    code = code[:-2] << np.uint64(16) | code[1:-1] << np.uint64(8) | code[2:] if len(padded) else code
    inner = np.arange(len(data)) + 2 * owner
    return (mix(code[inner] + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64), owner


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for row, texts in slices(batch.column(1)):
            language = batch.column(0).slice(row, len(texts)).dictionary_encode()
            words = split(texts, NOT_LETTERS, lower=True)
            bucket, owner = trigrams(words)
            spoken = np.repeat(language.indices.to_numpy(), np.diff(words.first))
            for k, name in enumerate(language.dictionary.to_pylist()):
                times = np.bincount(words.index[spoken == k], minlength=len(words.distinct))
                own = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                own += np.bincount(bucket, times[owner], BUCKETS).astype(np.int64)
    for name, own in counts.items():
        found = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(own[found])], ["lang", "bucket", "n"])


class LanguageModel:
    """Log likelihoods of trigram buckets in each language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        smooth = counts + 0.5
        self.scores = np.log(smooth / smooth.sum(axis=0, keepdims=True)).astype(np.float32)

    def mixture(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's share of each language, the probability of its best single language, and how much
        likelier its mixture makes it than chance does, where all buckets are equally frequent (logarithm)."""
        words = split(texts, NOT_LETTERS, lower=True)
        bucket, owner = trigrams(words)
        many, known = len(words.distinct), len(self.names)
        own = np.stack([np.bincount(owner, self.scores[bucket, k], many) for k in range(known)], axis=1)
        top = own.max(axis=1, initial=-np.inf, keepdims=True)
        likelihood = np.exp(own - top).astype(np.float32)[words.index]
        text, first = words.text, words.first

        def total(values: np.ndarray, first: np.ndarray = first) -> np.ndarray:
            out, full = np.zeros((len(first) - 1, *values.shape[1:])), np.flatnonzero(np.diff(first))
            if len(full):
                out[full] = np.add.reduceat(values, first[full], axis=0, dtype=np.float64)
            return out

        single = total((own - top)[words.index])
        share = np.eye(known)[single.argmax(axis=1)]
        best = single.max(axis=1)
        sure = np.exp(single - best[:, None])
        sure = 1 / sure.sum(axis=1)
        penalty = np.log(np.maximum(np.diff(first), 2))

        def estimate(start: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The shares and likelihoods of some of the texts."""
            chosen = np.zeros(len(texts), bool)
            chosen[rows] = True
            own = likelihood[chosen[text]]
            many = np.diff(first)[rows]
            bounds, place = np.append(0, np.cumsum(many)), np.repeat(np.arange(len(rows)), many)
            shares = start
            for _ in range(STEPS):
                weighted = own * shares.astype(np.float32)[place]
                shares = total(weighted / weighted.sum(axis=1, keepdims=True).clip(1e-30), bounds)
                shares /= shares.sum(axis=1, keepdims=True).clip(1e-30)
            seen = np.einsum("ij,ij->i", own, shares.astype(np.float32)[place])
            return shares, total(np.log(seen.clip(1e-30)), bounds)

        if known > 1:
            rows, number = np.arange(len(texts)), np.ones(len(texts), np.int64)
            order = (-estimate(np.full((len(texts), known), 1 / known), rows)[0]).argsort(axis=1, kind="stable")
            rank = order.argsort(axis=1)
            for size in range(2, known + 1):
                rows = rows[size - number[rows] <= PATIENCE]
                if not len(rows):
                    break
                shares, fit = estimate((rank[rows] < size) / size, rows)
                fit -= (size - 1) * penalty[rows]
                better = fit > best[rows]
                own = rows[better]
                best[own], share[own], number[own] = fit[better], shares[better], size
        chance = -np.log(BUCKETS) * np.bincount(owner, minlength=many)
        return share, sure, best + total((top[:, 0] - chance)[words.index])

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Each text's main language, how sure or how large a part of it that is, and what speaks for its mixture."""
        best, score, evidence = np.full(len(texts), len(self.names)), *np.zeros((2, len(texts)))
        spoken = np.flatnonzero(_has_letter(texts))
        if self.names and len(spoken):
            share, sure, gain = self.mixture(texts)
            evidence[spoken] = gain[spoken]
            best[spoken] = share[spoken].argmax(axis=1)
            score[spoken] = np.where(share.max(axis=1) == 1, sure, share.max(axis=1))[spoken]
        return {"lang_pred": np.array([*self.names, UNKNOWN], object)[best], "score": score.clip(0, 1), "evidence": evidence}


def train(documents: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the trigrams of all texts whose language is known.  The driver receives one
    number for each language and bucket, however many texts there are."""
    own = documents.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()
    rows = (own.mapInArrow(_count_all, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((BUCKETS, len(names)))
    place = {name: k for k, name in enumerate(names)}
    column = np.array([place[x] for x in rows["lang"].to_pylist()], np.int64)
    counts[rows["bucket"].to_numpy(), column] = rows["n"].to_numpy()
    return LanguageModel(names, counts)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the main language of each whole text, and ``score``, its share of
    the text or, for a text in one language, the probability of that language.  ``evidence``
    is the logarithm of how much better the known languages explain the text than chance does: for
    random letters and most texts in other languages it is far below 0.

    Texts that are null or without a letter get ``und`` and 0, as do all texts if the
    model knows no language.  All rows and all other columns stay; columns that already
    have one of the names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return annotate(documents, text, {"lang_pred": "string", "score": "double", "evidence": "double"},
                    lambda texts: shared.value.predict(texts))


def _has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, bounds = utf8(texts)
    found = np.diff(np.concatenate([[0], np.cumsum(~NOT_LETTERS[data] & (data < 128))])[bounds]) > 0
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, texts[row].as_py()))
    return found
