"""Chat transcripts as training text, with the spans that the loss covers.

A turn becomes ``### role: text</turn>`` and a line break.  Where a role or text
holds one of these control strings itself, a backslash is put before it, and
backslashes that already stand there are doubled, so that no text can pass for a
turn and every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import strings, utf8

OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>"
CONTROLS = f"{OPEN}|{CLOSE}"
SCHEMA = "conversation bigint, piece bigint, formatted string, loss array<struct<start: bigint, length: bigint>>"
#: Turns of an unfinished conversation are held back up to this many bytes.
HELD = 8 << 20


def escape(texts: pa.Array, controls: str) -> pa.Array:
    texts = pc.replace_substring_regex(texts, rf"(\\*)({controls})", r"\1\1\\\2")
    return pc.replace_substring_regex(texts, r"(\\+)\z", r"\1\1")


def unescape(text: str, controls: str) -> str:
    if "\\" not in text:
        return text
    return re.sub(rf"(\\+)({controls}|\Z)", lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """Copy segments of ``pool`` one after the other into one new buffer.  The indices
    are made for ``block`` bytes at a time, however long a segment is."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for at in range(0, len(out), block):
        to = min(at + block, len(out))
        a, b = np.searchsorted(ends, [at, to - 1], side="right") + [0, 1]
        part = np.minimum(ends[a:b], to) - np.maximum(begins[a:b], at)
        out[at:to] = pool[np.repeat(starts[a:b] - begins[a:b], part) + np.arange(at, to)]
    return out


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The formatted turns' bytes, the bounds of each turn, and where its text starts and how long it is."""
    constants = [np.frombuffer(x.encode(), np.uint8) for x in (OPEN, MIDDLE, f"{CLOSE}\n")]
    role_bytes, role_at = utf8(escape(roles, f"{CONTROLS}|{MIDDLE}"))
    text_bytes, text_at = utf8(escape(texts, CONTROLS))
    pool = np.concatenate([*constants, role_bytes, text_bytes])
    opening, middle, closing = np.cumsum([0, *map(len, constants[:-1])])
    own = sum(map(len, constants))
    starts, lengths = np.empty((2, len(texts), 5), np.int64)
    for k, (start, length) in enumerate([
            (opening, len(constants[0])), (own + role_at[:-1], np.diff(role_at)), (middle, len(constants[1])),
            (own + len(role_bytes) + text_at[:-1], np.diff(text_at)), (closing, len(constants[2]))]):
        starts[:, k], lengths[:, k] = start, length
    bounds = np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])
    return gather(pool, starts.ravel(), lengths.ravel()), bounds, bounds[:-1] + lengths[:, :3].sum(axis=1), lengths[:, 3]


def _format(turns: pa.Table, piece: int) -> pa.RecordBatch:
    """One row for each conversation among sorted turns; the first has the given piece number."""
    ids = turns["conversation"].combine_chunks().to_numpy(zero_copy_only=False)
    role, text = (pc.fill_null(turns[c].combine_chunks().cast(pa.large_string()), "") for c in ("role", "text"))
    data, bounds, starts, lengths = assemble(role, text)
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    rows = np.append(first, len(ids))
    spoken = pc.equal(role, "assistant").to_numpy(zero_copy_only=False)
    base = np.repeat(bounds[first], np.diff(rows))
    spans = pa.StructArray.from_arrays([pa.array((starts - base)[spoken]), pa.array(lengths[spoken])], ["start", "length"])
    counts = np.concatenate([[0], np.cumsum(spoken)])[rows]
    pieces = np.zeros(len(first), np.int64)
    pieces[0] = piece
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), pa.array(pieces), strings(data, bounds[rows]).cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)],
        ["conversation", "piece", "formatted", "loss"])


def _format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, piece, latest = None, 0, None
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            turns = pa.Table.from_batches([batch.slice(at, 2000)])
            turns = turns if held is None else pa.concat_tables([held, turns])
            ids = turns["conversation"].to_numpy()
            piece = piece if ids[0] == latest else 0
            latest = ids[-1]
            last = int(np.searchsorted(ids, latest))  # the last conversation may go on
            if last:
                yield _format(turns.slice(0, last), piece)
                held, piece = turns.slice(last), 0
            elif turns.nbytes > HELD:
                yield _format(turns, piece)
                held, piece = None, piece + 1
                continue
            else:
                held = turns
    if held is not None:
        yield _format(held, piece)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One formatted text per conversation, from a table with a row per turn.

    Turns are ordered by number, then role and text, so repeated rows stay and ties
    have one order; a null number comes first, and a null role or text is empty.  ``loss``
    lists the byte spans of the assistant's texts in ``formatted``.  A conversation
    of many megabytes continues in further rows, numbered by ``piece``, which follow each
    other in one partition, so no task ever holds a whole one.  Other columns are
    ignored, and an empty table gives an empty one.
    """
    own = turns.select(F.col(conversation).cast("bigint").alias("conversation"), F.col(turn).alias("turn"),
                       F.col(role).alias("role"), F.col(text).alias("text")).where("conversation is not null")
    return (own.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
            .select("conversation", "role", "text").mapInArrow(_format_all, SCHEMA))


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn of a formatted text."""
    at = 0

    def until(control: str) -> str:
        nonlocal at
        for found in re.compile(rf"(\\*){re.escape(control)}").finditer(formatted, at):
            if len(found[1]) % 2 == 0:
                part, at = formatted[at:found.end(1)], found.end()
                return part
        raise ValueError(f"no {control!r} after character {at}")

    while at < len(formatted):
        at += len(OPEN)
        role = unescape(until(MIDDLE), f"{CONTROLS}|{MIDDLE}")
        yield role, unescape(until(CLOSE), CONTROLS)
        at += 1


DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
           "formatted_chars bigint")


def _digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in DIGESTS.split(", ")]
    own, done = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if own is None or own[0] != row["conversation"]:
                done += [own] if own else []
                own = [row["conversation"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            formatted = row["formatted"]
            for role, text in parse(formatted):
                own[1] += 1
                own[2].update(f"{role}\n{text}\n".encode())
            data = formatted.encode()
            for span in row["loss"]:
                text = unescape(data[span["start"]:span["start"] + span["length"]].decode(), CONTROLS)
                own[3] += len(text)
                own[4].update(text.encode())
            own[5] += len(formatted)
        if done:
            yield _digest_rows(done, names)
            done = []
    if own:
        yield _digest_rows([own], names)


def _digest_rows(rows: list[list], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(names, [x.hexdigest() if hasattr(x, "hexdigest") else x for x in row])) for row in rows],
        pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read the output of ``format_conversations`` back and return, per conversation, the
    number of turns, a digest of all roles and texts, and the length and digest of what
    the loss covers, for comparing a training set with its source."""
    return formatted.mapInArrow(_digest_all, DIGESTS)
