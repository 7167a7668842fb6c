"""Hard negatives of anchor vectors: rows of another label that score almost like the best of the own one.

All scores are inner products of vectors rounded to whole numbers, so they are exact and ties
have one order.  The anchors, a stated set of queries, are compared with all rows in blocks.
Within a block, a spanning tree links each anchor to a near one: by Cauchy-Schwarz, a row's score
differs between the two by at most their distance times the row's length, so only rows whose
bounds reach into a window of wanted scores are scored anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadastra.llm.files import files_in, open_file
from cadastra.session import fresh_subdir

#: Anchors that are compared together; their file is read by every task.
BLOCK = 512
#: Rows that are bounded together, and bytes of them that a task holds at a time.
STRIP, HELD = 4096, 64 << 20
FOUND = "anchor bigint, mark bigint, ceiling double, row bigint, score double"


def matrix(vectors: pa.Array, scale: float) -> np.ndarray:
    """Scaled vectors, rounded down, as rows; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(ends - sizes, sizes)] = np.floor(scale * values)
    return out


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Each point after its parent, as (point, parent, distance), with the least sum of distances."""
    gap, parent, tree = np.full(len(points), np.inf), np.full(len(points), -1), []
    waiting = np.ones(len(points), bool)
    for _ in range(len(points)):
        own = int(np.argmin(np.where(waiting, gap, np.inf))) if tree else 0
        tree.append((own, int(parent[own]), float(gap[own]) if tree else 0.0))
        waiting[own] = False
        new = np.sqrt(((points - points[own]) ** 2).sum(axis=1))
        nearer = waiting & (new < gap)
        gap[nearer], parent[nearer] = new[nearer], own
    return tree


class Finds:
    """The first rows found so far in one window of scores."""

    def __init__(self, mark: int, floor: float, ceiling: float, most: int):
        self.mark, self.floor, self.ceiling, self.most = mark, floor, ceiling, most
        self.rows, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, rows: np.ndarray, scores: np.ndarray) -> None:
        inside = (scores >= self.floor) & (scores <= self.ceiling)
        if not inside.any():
            return
        rows, scores = np.append(self.rows, rows[inside]), np.append(self.scores, scores[inside])
        first = np.lexsort((rows, -scores))[:self.most]
        self.rows, self.scores = rows[first], scores[first]
        if len(first) == self.most:
            self.floor = self.scores[-1]  # rows below it can't enter any more


def search_block(anchors: pa.Table, rows: tuple[np.ndarray, ...], scale: float, same: bool, most: int) -> pa.RecordBatch:
    """The first rows of each window of each anchor of a block.  ``rows`` are ids, labels, vectors and their lengths."""
    ids, labels, vectors, lengths = rows
    own = matrix(anchors["vector"], scale)
    width = min(own.shape[1], vectors.shape[1])
    names, kinds = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    finds = [[Finds(w["mark"], w["floor"], w["ceiling"], most) for w in windows] for windows in anchors["windows"].to_pylist()]
    tree = spanning_tree(own)
    children = np.bincount([parent for _, parent, _ in tree[1:]], minlength=len(own))
    for at in range(0, len(ids), STRIP):
        part = slice(at, at + STRIP)
        bounds, left = {}, children.copy()
        for anchor, parent, distance in tree:
            if parent < 0:
                low = high = vectors[part, :width] @ own[anchor, :width]
                near = np.ones(len(low), bool)
            else:
                reach = distance * lengths[part] * (1 + 1e-9)
                low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
                left[parent] -= 1
                if not left[parent]:
                    del bounds[parent]
                near = np.zeros(len(low), bool)
                for w in finds[anchor]:
                    near |= (high >= w.floor) & (low <= w.ceiling)
                near &= (labels[part] == kinds[anchor]) == same
                found = np.flatnonzero(near)
                low[found] = high[found] = vectors[part, :width][found] @ own[anchor, :width]
            if left[anchor]:
                bounds[anchor] = low, high
            found = np.flatnonzero(near & ((labels[part] == kinds[anchor]) == same) & (ids[part] != names[anchor]))
            for w in finds[anchor]:
                w.add(ids[part][found], low[found])
    flat = [(name, w) for name, own in zip(names, finds) for w in own if len(w.rows)]
    sizes = [len(w.rows) for _, w in flat]
    return pa.RecordBatch.from_arrays(
        [np.repeat(np.array(x, kind), sizes) for x, kind in (
            ([n for n, _ in flat], np.int64), ([w.mark for _, w in flat], np.int64), ([w.ceiling for _, w in flat], np.float64))]
        + [np.concatenate([np.zeros(0, kind), *(getattr(w, c) for _, w in flat)]).astype(kind)
           for c, kind in (("rows", np.int64), ("scores", np.float64))],
        ["anchor", "mark", "ceiling", "row", "score"])


def _search(rows: DataFrame, anchors: DataFrame, scale: float, same: bool, most: int) -> DataFrame:
    """The first ``most`` rows in each of the anchors' windows, with their ``rank``: rows of the
    anchor's own label, or of others."""
    folder = fresh_subdir(rows.sparkSession, "anchors")
    # Anchors of one label stand together, as they are near each other.
    anchors.sort("label", "id").write.option("maxRecordsPerFile", BLOCK).parquet(folder)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in held(batches):
            vectors = matrix(table["vector"], scale)
            own = table["id"].to_numpy(), table["label"].to_numpy(), vectors, np.sqrt((vectors ** 2).sum(axis=1))
            for name in files_in(folder, ".parquet"):
                with open_file(name) as file:
                    block = pq.read_table(file)
                if len(block):
                    yield search_block(block, own, scale, same, most)

    order = Window.partitionBy("anchor", "mark").orderBy(F.desc("score"), "row")
    return rows.mapInArrow(scan, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they take up ``HELD`` bytes as 64-bit numbers."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += 8 * len(batch.column(batch.schema.get_field_index("vector")).flatten())
        if size >= HELD:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def mine_hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: float = 256, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """Rows of other labels that an anchor can hardly tell from those of its own.

    ``anchors`` is a condition on the table's columns.  An anchor's positives are the other rows of
    its label that score highest, and the negatives of each are the first rows of other labels
    whose score lies between ``percent`` of the positive's and the positive's own; equal scores
    are ordered by id.  There are fewer where fewer exist, and no row for a positive without any.

    Ids are whole numbers.  Rows without an id, label or vector, or with a null, infinite or NaN
    component, take no part; of rows with equal ids only the smallest by label and vector does.
    Shorter vectors count as ending in zeros.  Scores are exact up to 2**53.  Other columns are
    ignored, and an empty table gives an empty one.
    """
    spark, folder = rows.sparkSession, fresh_subdir(rows.sparkSession, "vectors")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    own = rows.select(F.col(key).try_cast("bigint").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector"),
                      F.coalesce(anchors, F.lit(False)).alias("anchor"),
                      (F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))).alias("whole"))
    (own.where("whole and id is not null").groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("own"))
     .select("id", "own.*").write.parquet(folder))
    table = spark.read.parquet(folder)
    queries = table.where("anchor").select("id", "label", "vector")

    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("mark"), F.lit(float("-inf")).alias("floor"),
                                  F.lit(float("inf")).alias("ceiling")))
    best = _search(table, queries.withColumn("windows", everything), scale, True, positives)
    window = F.struct(F.col("row").alias("mark"),
                      F.ceil(F.col("score") * percent / 100).cast("double").alias("floor"), F.col("score").alias("ceiling"))
    wanted = best.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = _search(table, queries.join(wanted, "id"), scale, False, negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("mark").alias("positive_id"), "rank", F.col("row").alias("negative_id"),
        F.col("ceiling").cast("bigint").alias("positive_score"), F.col("score").cast("bigint").alias("negative_score"))
