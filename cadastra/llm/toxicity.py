"""Toxicity scores from weak supervision.

Words that mark toxic texts are found in a labelled sample.  They, a few patterns and
the given labels, which may be wrong, are voters.  A generative model estimates how often each voter is right
and how much they repeat each other.  Its posterior labels train a linear classifier
that scores any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.columns import annotate
from cadastra.llm.words import NOT_LETTERS, slices, split

#: Labelled texts that the models are fitted on.
SAMPLE = 20_000
#: A word is known if its likelihood ratio between toxic and other texts is at least this; chance
#: reaches it for one word in ten thousand.
SURPRISE = 15.0
#: Shouting, direct insults and masked swear words.
PATTERNS = [r"\b[A-Z]{4,}\b.*\b[A-Z]{4,}\b", r"(?i)\byou('re| are) (a|an|so|such)\b", r"!{3,}",
            r"(?i)\b(f[*@#]+k|s[*@#]+t|b[*@#]+h)\w*", r"(?i)\b(shut up|go to hell|drop dead)\b"]


def marks(texts: pa.Array, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows and numbers of all marks in a large-string column without nulls: first the
    lexicon's words, then the patterns.  Each mark counts once for a text."""
    words = split(texts, NOT_LETTERS, lower=True)
    known = pc.fill_null(pc.index_in(words.distinct, lexicon), -1).to_numpy(zero_copy_only=False)[words.index]
    size = len(lexicon) + len(PATTERNS)
    own = np.unique(words.text[known >= 0] * size + known[known >= 0])
    matched = [np.flatnonzero(pc.match_substring_regex(texts, p).to_numpy(zero_copy_only=False)) for p in PATTERNS]
    row = np.concatenate([own // size, *matched]).astype(np.int64)
    return row, np.concatenate([own % size, *(np.full(len(m), len(lexicon) + k) for k, m in enumerate(matched))]).astype(np.int64)


def label_model(votes: np.ndarray, given: np.ndarray, steps: int = 30) -> np.ndarray:
    """The probability that each row is positive, from its 0/1 votes and its given 0/1 label.

    Each voter has a rate of voting for positive and for negative rows.  Voters that still
    go together within the two groups of rows share their weight, as they say the same thing.
    The given label is trusted as far as the voters bear it out, so that a wrong one can be
    outvoted.  What the voters say together counts as far as it foretells given labels: many of
    them can agree on something else, such as a text's language.
    """
    def share(values: np.ndarray, of: np.ndarray, prior: float) -> np.ndarray:
        return (of @ values + 0.5 * prior) / (of.sum() + prior)

    prior = np.clip(given.mean(), 1e-3, 1 - 1e-3)
    right, wrong = share(votes, given, prior), share(votes, 1 - given, 1 - prior)
    trust, doubt = 0.8, 0.1  # the label's own rates to start with
    weight = np.ones(votes.shape[1])
    for step in range(steps):
        right, wrong = np.clip(right, 1e-5, 1 - 1e-5), np.clip(wrong, 1e-5, 1 - 1e-5)
        yes, no = np.log(right / wrong), np.log((1 - right) / (1 - wrong))
        said = (votes @ (weight * (yes - no)) + weight @ no) / 10
        slope, level = fit_linear(said[:, None], given)
        labelled = 1 / (1 + np.exp(-(slope * said + level).clip(-30, 30)))
        own = ((labelled - doubt) / max(trust - doubt, 0.05)).clip(1e-4, 1 - 1e-4)  # without the labels' errors
        odds = np.log(own / (1 - own)) + np.where(given > 0, np.log(trust / doubt), np.log((1 - trust) / (1 - doubt)))
        posterior = 1 / (1 + np.exp(-odds.clip(-30, 30)))
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        right, wrong = share(votes, posterior, prior), share(votes, 1 - posterior, 1 - prior)
        trust = np.clip(share(given, posterior, 1), 0.01, 0.99)
        doubt = np.clip(share(given, 1 - posterior, 1), 0.001, 0.99)
        if step % 10 == 5:
            rest = votes - posterior[:, None] * right - (1 - posterior[:, None]) * wrong
            rest /= np.sqrt((rest ** 2).sum(axis=0)).clip(1e-9)
            together = np.abs(rest.T @ rest)
            np.fill_diagonal(together, 0)
            weight = 1 / (1 + np.where(together > 0.2, together, 0).sum(axis=1))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the intercept."""
    rows = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    weights = np.zeros(rows.shape[1])
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        guess = 1 / (1 + np.exp(-(rows @ weights).clip(-30, 30)))
        slope = rows.T @ (target - guess) - ridge * weights
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows + np.diag(ridge)
        weights += np.linalg.solve(curve, slope)
    return weights


@dataclass
class ToxicityModel:
    lexicon: list[str]
    weights: np.ndarray  #: of the lexicon's words, the patterns, and the intercept

    def score(self, texts: pa.Array) -> np.ndarray:
        row, mark = marks(texts, pa.array(self.lexicon, pa.large_string()))
        odds = np.bincount(row, self.weights[mark], len(texts)) + self.weights[-1]
        return 1 / (1 + np.exp(-odds.clip(-30, 30)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column(1), 16 << 20):
            toxic = batch.column(0).slice(row, len(texts)).to_numpy(zero_copy_only=False)
            words = split(texts, NOT_LETTERS, lower=True)
            many = max(1, len(words.distinct))
            once = np.unique(words.text * many + words.index)
            text, word = once // many, once % many
            yield pa.RecordBatch.from_arrays(
                [words.distinct.cast(pa.string()), pa.array(np.bincount(word, toxic[text], len(words.distinct))),
                 pa.array(np.bincount(word, minlength=len(words.distinct)))], ["word", "toxic", "texts"])


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit on the texts of up to ``sample`` labelled keys, picked by a hash of the key.

    Only that sample is broadcast and only its marks reach the driver.  Equal texts count
    once.  Without any labelled text every score is 0.
    """
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("toxic")).dropna()
              .orderBy(F.xxhash64("key"), "key").limit(sample))
    own = (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()
           .join(F.broadcast(chosen), "key").groupBy(F.xxhash64("text").alias("copy"))
           .agg(F.max_by("text", "key").alias("text"), F.max_by("toxic", "key").alias("toxic"))
           .select("toxic", "text")).checkpoint()
    total = own.agg(F.count("*"), F.sum("toxic")).first()
    if not total[0]:
        return ToxicityModel([], np.append(np.zeros(len(PATTERNS)), -30.0))
    toxic, clean = (total[1] or 0) + 1.0, total[0] - (total[1] or 0) + 1.0
    counted = (own.mapInArrow(_count_words, "word string, toxic double, texts bigint").groupBy("word")
               .agg(F.sum("toxic").alias("a"), F.sum("texts").alias("n")).where("n >= 3")
               .withColumn("odds", F.log((F.col("a") + 0.5) / toxic / ((F.col("n") - F.col("a") + 0.5) / clean))))
    rate, rest = toxic / (toxic + clean), F.col("n") - F.col("a")
    surprise = 2 * sum(F.when(k > 0, k * F.log(k / (F.col("n") * share))).otherwise(0.0)
                       for k, share in ((F.col("a"), rate), (rest, 1 - rate)))
    lexicon = [r["word"] for r in counted.where(surprise >= SURPRISE).orderBy(F.col("odds").desc(), "word").collect()]
    size = len(lexicon) + len(PATTERNS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(lexicon, pa.large_string())
        for batch in batches:
            for at, texts in slices(batch.column(1), 16 << 20):
                row, mark = marks(texts, known)
                order = np.argsort(row, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(mark[order], pa.int32()))], ["toxic", "marks"])

    found = own.mapInArrow(find, "toxic double, marks array<int>").toArrow()
    column = found["marks"].combine_chunks()
    votes = np.zeros((len(found), size), np.float32)
    votes[pc.list_parent_indices(column).to_numpy(), column.flatten().to_numpy()] = 1
    given = found["toxic"].to_numpy()
    return ToxicityModel(lexicon, fit_linear(votes, label_model(votes, given)))


def score_texts(documents: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score``, the probability that each whole text is toxic, and ``predicted``, 1 from
    the threshold on.  A null text is scored as an empty one.  All rows and other columns stay;
    columns that already have these names are replaced."""
    scored = annotate(documents.drop("predicted"), text, {"score": "double"}, lambda texts: {"score": model.score(texts)})
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
