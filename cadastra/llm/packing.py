"""Packing of tokenized texts into training sequences with little padding.

How many pieces of each length there are is a cutting-stock problem.  A linear program
over patterns, the ways to fill one sequence, is solved by column generation: dynamic
programming finds the pattern worth most at the program's current prices.  The program's
size depends on the number of lengths, not of texts; Spark then deals the texts,
ranked within each length, out to the patterns' places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.token_files import checksum
from cadastra.llm.tokens import encoder
from cadastra.llm.words import slices
from cadastra.session import materialize

#: Lengths are told apart in steps of so many tokens.
STEP = 16
#: The program is solved when no pattern could save more than this share.
GAP = 5e-3


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pieces, as a count for each size, that fit into the capacity and are worth most."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if k := fitting[room]:
            worth = value[room - sizes[:k]] + prices[:k]
            if worth[best := int(worth.argmax())] > value[room] + 1e-12:
                value[room], taken[room] = worth[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern, value[capacity]


def fill_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, fractions included, to place the demand
    in the fewest sequences: the revised simplex method with columns priced on demand."""
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    for step in range(20 * len(sizes)):
        if step % 100 == 99:
            inverse = np.linalg.inv(basis)
        prices = inverse.sum(axis=0)
        pattern, value = best_pattern(prices, sizes, capacity)
        if value <= 1 + GAP:
            break
        column, amounts = inverse @ pattern, inverse @ demand
        ratios = np.where(column > 1e-9, amounts / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = pattern
        inverse[out] /= column[out]
        column[out] = 0
        inverse -= np.outer(column, inverse[out])
    return basis.T, (inverse @ demand).clip(0)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns, as counts by size, and how often to use each, so that every piece has a place.
    The fractions that rounding leaves over are placed first-fit, longest first."""
    if not counts:
        return []
    sizes = np.array(sorted(counts))
    demand = np.array([counts[s] for s in sizes], float)
    patterns, times = fill_patterns(demand, sizes, capacity)
    times = np.floor(times + 1e-6)
    rest = demand - times @ patterns
    while (rest < 0).any():  # rounding errors of the program
        short = int(rest.argmin())
        times[np.flatnonzero((patterns[:, short] > 0) & (times > 0))[0]] -= 1
        rest = demand - times @ patterns
    chosen = [({int(sizes[k]): int(p[k]) for k in np.flatnonzero(p)}, int(t)) for p, t in zip(patterns, times) if t]
    free, bins = np.zeros(0, np.int64), []
    for k in reversed(range(len(sizes))):
        for _ in range(int(round(rest[k]))):
            fits = np.flatnonzero(free >= sizes[k])
            if not len(fits):
                free, fits = np.append(free, capacity), [len(free)]
                bins.append({})
            free[fits[0]] -= sizes[k]
            bins[fits[0]][int(sizes[k])] = bins[fits[0]].get(int(sizes[k]), 0) + 1
    return chosen + [(b, 1) for b in bins]


def places(patterns: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size: the ends of its patterns' ranks, their first sequences, and pieces in each sequence."""
    found: dict[int, list] = {}
    first = 0
    for pattern, times in patterns:
        for size, many in pattern.items():
            found.setdefault(size, []).append((many * times, first, many))
        first += times
    return {size: (np.cumsum([x[0] for x in own]), *np.array(own).T[1:]) for size, own in found.items()}


def cut_texts(documents: DataFrame, tokenizer: str, end: int = 2, capacity: int = 4096,
              key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode all whole texts, each followed by the id ``end``, and cut them into pieces of at
    most ``capacity`` tokens: the key, ``start`` in its text, ``length``, ``ids_crc32``, the text's
    ``doc_tokens`` and, if asked for, the ``ids``.  A null text is empty and has one piece."""
    own = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                ids, bounds = encode.encode(texts)
                ids = np.insert(ids, bounds[1:], end)
                bounds = bounds + np.arange(len(bounds))
                total = np.diff(bounds)
                many = -(-total // capacity)
                owner = np.repeat(np.arange(len(texts)), many)
                start = (np.arange(len(owner)) - (np.cumsum(many) - many)[owner]) * capacity
                length = np.minimum(total[owner] - start, capacity)
                at = bounds[owner] + start
                pieces = [ids[a:b] for a, b in zip(at, at + length)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)).take(pa.array(owner)), pa.array(start), pa.array(length),
                     pa.array([checksum(p) for p in pieces], pa.int64()), pa.array(total[owner]),
                     *([pa.array([p.astype(np.int32) for p in pieces], pa.list_(pa.int32()))] if with_ids else [])],
                    ["key", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])])

    kind = own.schema["key"].dataType.simpleString()
    return own.mapInArrow(cut, f"key {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
                          + ", ids array<int>" * with_ids).withColumnRenamed("key", key)


def _compress(ids: pa.Array) -> pa.Array:
    """Each list of ids as a compressed binary value, with the bytes of equal rank side by side."""
    bounds, data = ids.offsets.to_numpy(), ids.values.to_numpy()
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(data[a:b].view(np.uint8).reshape(-1, 4).T.tobytes()) for a, b in zip(bounds, bounds[1:])], pa.binary())


def _expand(packed: pa.Array) -> pa.Array:
    expand = zstandard.ZstdDecompressor().decompress
    own = [np.frombuffer(expand(x), np.uint8).reshape(4, -1).T for x in packed.to_pylist()]
    return pa.array([np.ascontiguousarray(x).view(np.int32).ravel() for x in own], pa.list_(pa.int32()))


def _recode(pieces: DataFrame, change: Callable[[pa.Array], pa.Array], kind: str, at_once: int = 1000) -> DataFrame:
    """Replace the column ``ids``, some rows at a time."""
    at = pieces.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, at_once):
                part = batch.slice(row, at_once)
                yield part.set_column(at, "ids", change(part.column(at)))

    return pieces.mapInArrow(run, ", ".join(
        f"`{f.name}` {kind if f.name == 'ids' else f.dataType.simpleString()}" for f in pieces.schema))


def pack(pieces: DataFrame, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of texts, given by key, ``start`` and ``length``.

    The pieces of a sequence follow each other without a gap and hold at most ``capacity``
    tokens.  Other columns stay; ``ids`` are compressed while they are dealt out.  Equal rows are
    separate pieces.  An empty table gives an empty one.
    """
    if "ids" in pieces.columns:
        packed = _place(_recode(pieces, _compress, "binary"), capacity, key)
        return _recode(packed, _expand, "array<int>")
    return _place(pieces, capacity, key)


def _place(pieces: DataFrame, capacity: int, key: str) -> DataFrame:
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = materialize(pieces.withColumn("size", F.ceil(F.col("length") / STEP).cast("int"))
                      .withColumn("part", F.pmod(F.xxhash64(key, "start"), F.lit(parts)).cast("int")))
    by_part = own.groupBy("size", "part").count()
    counts = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    table = places(plan(counts, capacity // STEP))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = (own.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy(key, "start")) - 1)
              .join(before, ["size", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before"))
    at = [ranked.columns.index(c) for c in ("size", "rank")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(k).to_numpy() for k in at)
            sequence = np.zeros(len(size), np.int64)
            for own in np.unique(size):
                rows = np.flatnonzero(size == own)
                ends, first, many = table[int(own)]
                pattern = np.searchsorted(ends, rank[rows], side="right")
                earlier = np.append(0, ends)[pattern]
                sequence[rows] = first[pattern] + (rank[rows] - earlier) // many[pattern]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence)], [*batch.schema.names, "sequence_id"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema) + ", sequence_id bigint"
    within = Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), key, "start", "rank")
    return (ranked.mapInArrow(place, schema)
            .withColumn("offset", F.coalesce(F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .drop("size", "rank"))
