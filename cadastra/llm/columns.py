"""New columns computed from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cadastra.llm.words import slices


def annotate(documents: DataFrame, text: str, added: dict[str, str],
             describe: Callable[[pa.Array], dict], size: int = 4 << 20) -> DataFrame:
    """Add columns, given by name and type, that ``describe`` computes for texts.

    It gets about ``size`` bytes of whole texts at a time, nulls as empty texts, and
    returns an array for each column.  All rows and other columns stay; columns that
    already have one of the names are replaced.
    """
    own = documents.drop(*added)
    at = own.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(at), size):
                found, part = describe(texts), batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[c]) for c in added)],
                                                 [*part.schema.names, *added])

    new = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in added.items()))
    return own.mapInArrow(run, StructType(own.schema.fields + new.fields))
