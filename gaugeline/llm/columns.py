"""Add columns computed from whole texts to a table, batch by batch and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.llm import spans


class _Adder:
    def __init__(self, function: Callable[[pa.Array], list[pa.Array]], names: list[str], most: int) -> None:
        self.function, self.names, self.most = function, names, most

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text", self.most):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *self.function(batch.column("text"))], [*batch.schema.names, *self.names])


def add_columns(docs: DataFrame, function: Callable[[pa.Array], list[pa.Array]], new: str,
                most: int = 2 << 20) -> DataFrame:
    """``docs`` with the columns ``new`` (DDL) that ``function`` makes of its ``text``.

    Columns of the same names are replaced; all others stay. ``most`` bounds the bytes of
    text in one call, unless a single text is longer.
    """
    fields = StructType.fromDDL(new)
    docs = docs.drop(*fields.names)
    return docs.mapInArrow(_Adder(function, fields.names, most), StructType(docs.schema.fields + fields.fields))


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_2``, ``name_3``, ... that is no column of ``docs``, whatever its case."""
    taken = {c.lower() for c in docs.columns}
    return next(n for n in (name, *(f"{name}_{i}" for i in range(2, len(taken) + 3))) if n.lower() not in taken)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fifth of ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))
