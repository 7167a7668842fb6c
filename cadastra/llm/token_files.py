"""Corpora as files of equally long token sequences.

A file is an Arrow file whose record batches hold two fixed-size lists: the token ids and
a mask that is false where the last sequence is filled up.  Mapped into memory, any
sequence is read in place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.files import make_folder, mapped, new_file
from cadastra.llm.tokens import encoder
from cadastra.llm.words import slices
from cadastra.session import fresh_subdir, materialize

#: Sequences in a record batch.
ROWS = 512


class TokenWriter:
    """Cuts a stream of token ids into the sequences of one file."""

    def __init__(self, stream: pa.NativeFile, length: int, vocabulary: int):
        self.kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32
        self.length, self.held, self.size = length, [], 0
        self.file = pa.ipc.new_file(stream, pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)), ("mask", pa.list_(pa.bool_(), length))]))

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.size += len(ids)
        if self.size >= ROWS * self.length:
            ready = np.concatenate(self.held)
            whole = len(ready) // (ROWS * self.length) * ROWS * self.length
            for at in range(0, whole, ROWS * self.length):
                self._write(ready[at:at + ROWS * self.length])
            self.held, self.size = [ready[whole:]], len(ready) - whole

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        columns = [np.append(ids, np.zeros(padding, self.kind)), np.arange(len(ids) + padding) < len(ids)]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, ["ids", "mask"]))

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.held))
        self.file.close()


class TokenFile:
    """Random access to the sequences and tokens of a file."""

    def __init__(self, uri: str):
        self.batches = pa.ipc.open_file(pa.BufferReader(mapped(uri)))
        self.length = self.batches.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[pa.Array, pa.Array]:
        """The ids and the mask of one sequence, without copying them."""
        batch = self.batches.get_batch(number // ROWS)
        return tuple(batch.column(c)[number % ROWS].values for c in ("ids", "mask"))

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Ids from a position on, counted over the whole file."""
        parts, size = [], ROWS * self.length
        while count > 0:
            ids = self.batches.get_batch(start // size).column("ids").values.to_numpy()
            parts.append(ids[start % size:start % size + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_tokens(documents: DataFrame, tokenizer: str, end: int = 0, length: int = 2048,
                 folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all whole texts and write them as token files in ascending order of their keys.

    Each text is followed by the id ``end``; a null text is empty.  Returns the index: for each
    text its key, ``file``, ``position`` there, ``start`` among the tokens of all files, and ``n_tokens``.
    Equal keys stay separate texts.  An empty table gives an empty index.
    """
    folder = folder or fresh_subdir(documents.sparkSession, "tokens")
    make_folder(folder)
    own = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encode, part, position = encoder(tokenizer), TaskContext.get().partitionId(), 0
        uri = f"{folder}/{part:06d}-{os.urandom(6).hex()}.arrow"
        with new_file(uri) as stream:
            file = TokenWriter(stream, length, max(end + 1, encode.tokenizer.get_vocab_size()))
            for batch in _with(first, batches):
                for row, texts in slices(batch.column(1)):
                    ids, bounds = encode.encode(texts)
                    file.add(np.insert(ids, bounds[1:], end))
                    counts = np.diff(bounds) + 1
                    starts = position + np.cumsum(counts) - counts
                    position += int(counts.sum())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, len(texts)), pa.array([part] * len(texts), pa.int32()),
                         pa.array([uri] * len(texts)), pa.array(starts), pa.array(counts)],
                        ["key", "part", "file", "position", "n_tokens"])
            file.close()

    kind = own.schema["key"].dataType.simpleString()
    index = materialize(own.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        write, f"key {kind}, part int, file string, position bigint, n_tokens bigint"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(F.broadcast(files), "part").select(
        F.col("key").alias(key), "file", "position", (F.col("before") + F.col("position")).alias("start"), "n_tokens")


def _with(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def checksum(ids: np.ndarray) -> int:
    """The unsigned CRC-32 of ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def read_checksums(index: DataFrame) -> DataFrame:
    """Read every text of an index back from its file and add ``ids_crc32``, the checksum of its ids."""
    at = [index.columns.index(c) for c in ("file", "position", "n_tokens")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, position, count in zip(*(batch.column(c).to_pylist() for c in at)):
                if uri != name:
                    name, file = uri, TokenFile(uri)
                sums.append(checksum(file.tokens(position, count)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    return index.mapInArrow(read, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema) + ", ids_crc32 bigint")
