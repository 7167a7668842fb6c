"""Finds passages of benchmark items in texts, slightly edited ones included.

The CGK embedding walks along a passage, standing still or moving on as random bits of
the word it stands on say.  Few edits leave most of the walk as it was, so edit
distance becomes Hamming distance, and samples of a few steps collide for similar
passages.  Candidates found that way are verified by their exact edit distance.

Windows start where a text has several triples of neighbouring words of the items: a
passage within the limit of one edit in six words always keeps about half of its triples.

Short items are only found unedited, by the hash of all their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.columns import annotate
from cadastra.llm.words import NOT_ALPHANUMERIC, chain, mix, set_apart, slices, split, whole_runs

#: Share of similar passages that the samples should find together.
RECALL = 0.99
#: Steps of a walk in one sample, and the chance that an edited passage keeps one of them.
SAMPLED, KEPT = 3, 0.6
REPEATS = math.ceil(math.log(1 - RECALL) / math.log(1 - KEPT ** SAMPLED))
#: Items are compared with texts in blocks of at most this many characters.
BLOCK = 16 << 20
SCREEN = 1 << 22


def distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest words to insert, drop or change for the item to begin the text."""
    if len(text) >= len(item) and (text[:len(item)] == item).all():
        return 0
    place = np.arange(len(text) + 1)
    row = place.copy()
    for k, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.append(k, row[:-1] + (text != word)))
        row = np.minimum.accumulate(new - place) + place
    return int(row.min())


class Items:
    """Benchmark items, ready to be looked for."""

    def __init__(self, keys: list, texts: list[str], min_words: int):
        words = split(set_apart(pa.array(texts, pa.large_string())), NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        own = [hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        kept = [k for k, item in enumerate(own) if len(item) >= min_words]
        short = [k for k, item in enumerate(own) if 0 < len(item) < min_words]
        self.keys, self.items = [keys[k] for k in kept + short], [own[k] for k in kept]
        self.short = {}  # for each number of words: the items' hashes, ascending, and places in keys
        for size in sorted({len(own[k]) for k in short}):
            rows = np.array([j for j, k in enumerate(short, len(kept)) if len(own[k]) == size])
            hashed = np.array([chain(own[k], size)[0] for k in short if len(own[k]) == size], np.uint64)
            order = np.argsort(hashed, kind="stable")
            self.short[size] = hashed[order], rows[order]
        sizes = np.array([len(x) for x in self.items], np.int64)
        self.allowed = sizes // 6
        self.vocabularies = [set(x.tolist()) for x in self.items]
        self.triples = np.unique(np.concatenate([np.zeros(0, np.uint64), *(chain(x, 3) for x in self.items)]))
        self.screen = np.zeros(SCREEN, bool)
        self.screen[self.triples % np.uint64(SCREEN)] = True
        # Items of similar length share a length for their walks.
        self.classes = np.floor(np.log(sizes / min_words) / np.log(1.5) + 1e-9).astype(np.int64)
        self.steps = {int(c): int(1.5 * min_words * 1.5 ** c) for c in np.unique(self.classes)}
        # Each edit breaks three triples at most: for each class, a stretch of words and the triples left in it.
        self.dense = [(int((sizes + self.allowed)[own].max()), int((sizes - 2 - 3 * self.allowed)[own].min()))
                      for own in (self.classes == c for c in self.steps)]
        flat = np.concatenate([np.zeros(0, np.uint64), *self.items])
        ends = np.cumsum(sizes)
        found = []
        for c, keys in self.walk(flat, ends - sizes, ends):
            rows = np.flatnonzero(self.classes == c)
            found.append((keys[rows], rows))
        samples = np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in found)])
        order = np.argsort(samples, kind="stable")
        self.samples = samples[order]
        self.owners = np.concatenate([np.zeros(0, np.int64), *(r for _, r in found)])[order]

    def walk(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each sample of the walks from each start, with the class of item lengths it is for."""
        if not self.steps or not len(words):
            return
        padded = np.append(words, np.uint64(0))
        for repeat in range(REPEATS):
            random = np.random.default_rng(repeat)
            picked = {c: set(random.choice(n, SAMPLED, replace=False).tolist()) for c, n in self.steps.items()}
            keys = {c: np.full(len(starts), repeat * 1000 + c, np.uint64) for c in picked}
            bits, at = mix(padded + np.uint64(repeat + 1)), starts
            for step in range(max(self.steps.values())):
                here = np.where(at < ends, at, len(words))
                for c, steps in picked.items():
                    if step in steps:
                        keys[c] = mix(keys[c] + padded[here])
                at = at + (bits[here] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
            yield from keys.items()

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """Row, item, first word and edits of each item in each text."""
        words = split(set_apart(texts), NOT_ALPHANUMERIC, lower=True)
        hashes, first = words.hashes(), words.first
        return sorted(self._find_edited(hashes, first) + self._find_short(hashes, first))

    def _find_short(self, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The first place of each short item in each text."""
        found: dict[tuple[int, int], int] = {}
        for size, (known, items) in self.short.items():
            runs = whole_runs(first, size)
            keys = chain(hashes, size)[runs]
            hits = np.flatnonzero(np.isin(keys, known))
            text = np.searchsorted(first, runs[hits], side="right") - 1
            low, high = (np.searchsorted(known, keys[hits], side=s) for s in ("left", "right"))
            _, once = np.unique(text * len(known) + low, return_index=True)
            for k in once.tolist():
                for item in items[low[k]:high[k]].tolist():
                    found[int(text[k]), item] = int(runs[hits[k]] - first[text[k]])
        return [(*place, start, 0) for place, start in found.items()]

    def _find_edited(self, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The long items; of several places, that which the most samples point to."""
        if not self.items:
            return []
        runs = whole_runs(first, 3)
        triples = chain(hashes, 3)[runs]
        near = np.flatnonzero(self.screen[triples % np.uint64(SCREEN)])
        hits = runs[near[np.isin(triples[near], self.triples)]]
        if not len(hits):
            return []
        text = np.searchsorted(first, hits, side="right") - 1
        enough = np.zeros(len(hits), bool)
        for stretch, least in self.dense:
            to = np.searchsorted(hits, np.minimum(hits + stretch, first[text + 1]))
            enough |= to - np.arange(len(hits)) >= least
        hits, text = hits[enough], text[enough]
        if not len(hits):
            return []
        fresh = np.append(True, np.diff(hits) > 1)
        back = np.arange(1, 3 * int(self.allowed.max()) + 1)
        earlier = hits[fresh][:, None] - back
        earlier = earlier[earlier >= first[text[fresh]][:, None]]
        starts = np.unique(np.concatenate([hits, earlier]))
        text = np.searchsorted(first, starts, side="right") - 1
        pairs = []
        for _, keys in self.walk(hashes, starts, first[text + 1]):
            low, high = (np.searchsorted(self.samples, keys, side=s) for s in ("left", "right"))
            many = high - low
            rows = np.repeat(np.arange(len(keys)), many)
            pairs.append((rows, self.owners[np.arange(len(rows)) + np.repeat(low - np.cumsum(many) + many, many)]))
        rows, items = (np.concatenate(x) for x in zip(*pairs))
        pair, votes = np.unique(rows * len(self.items) + items, return_counts=True)
        found = {}
        for k in np.argsort(-votes, kind="stable"):
            row, item = divmod(int(pair[k]), len(self.items))
            place, start = (int(text[row]), item), int(starts[row])
            if place not in found:
                size = len(self.items[item]) + int(self.allowed[item])
                window = hashes[start:min(start + size, int(first[place[0] + 1]))]
                if len(self.vocabularies[item].difference(window.tolist())) > self.allowed[item]:
                    continue  # each missing word takes an edit
                edits = distance(self.items[item], window)
                if edits <= self.allowed[item]:
                    found[place] = (start - int(first[place[0]]), edits)
        return [(*place, *where) for place, where in found.items()]


def _blocks(benchmark: DataFrame, min_words: int, key: str, text: str) -> list[Broadcast]:
    """The benchmark's items, ready to be looked for, in blocks of bounded size."""
    items = benchmark.select(F.col(key).alias("item"), F.col(text).alias("text")).dropna(subset=["text"])
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        found.append(benchmark.sparkSession.sparkContext.broadcast(Items([r[0] for r in rows], [r[1] for r in rows], min_words)))
    return found


def find_items(documents: DataFrame, benchmark: DataFrame, min_words: int = 8, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every benchmark item that a text contains with at most one edited word in six.

    Returns both keys, ``first_word``, the item's place in the text, and ``edits``.  Words are
    runs of letters and digits, in lower case for A-Z; in scripts written without blanks, each character
    is a word.  An item of fewer than ``min_words`` words must stand in the text unedited, and one without
    words is never found.  Null texts contain nothing, equal rows are each
    reported, and an empty table on either side gives an empty result.
    """
    own = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = [f.dataType.simpleString() for f in (own.schema["key"], benchmark.schema[item_key])]
    item_type = pa.int64() if kinds[1] in ("int", "bigint") else pa.string()
    out = None
    for shared in _blocks(benchmark, min_words, item_key, item_text):

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for row, texts in slices(batch.column(1)):
                    found = np.array(items.find(texts), np.int64).reshape(-1, 4)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(found[:, 0] + row)),
                         pa.array([items.keys[k] for k in found[:, 1]], item_type), *map(pa.array, found[:, 2:].T)],
                        ["key", "item", "first_word", "edits"])

        part = own.mapInArrow(find, f"key {kinds[0]}, item {'bigint' if item_type == pa.int64() else 'string'}, first_word bigint, edits bigint")
        out = part if out is None else out.unionAll(part)
    return out.withColumnsRenamed({"key": key, "item": item_key})


def count_items(documents: DataFrame, benchmark: DataFrame, min_words: int = 8, text: str = "text",
                item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``n_items``, how many benchmark items ``find_items`` finds in each text.  All rows and
    other columns stay, so texts need no key."""
    blocks = _blocks(benchmark, min_words, item_key, item_text)

    def count(texts: pa.Array) -> dict[str, np.ndarray]:
        rows = [row for shared in blocks for row, *_ in shared.value.find(texts)]
        return {"n_items": np.bincount(np.array(rows, np.int64), minlength=len(texts))}

    return annotate(documents, text, {"n_items": "bigint"}, count)
