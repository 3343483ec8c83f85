"""Per-text work inside Spark tasks: one Arrow batch of texts in, one struct column out."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Rows of an Arrow batch that a worker turns into Python values at a time.
ROWS_AT_ONCE = 512


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def struct_of_row(columns: list[Column], schema: str, worker: Callable[..., Callable[..., tuple]], *args) -> Column:
    """A struct column computed in Python from the values of ``columns``, row by row.

    ``worker(*args)`` is called once per task, so it can build tables that all
    rows of the task share; the function it returns maps one row's values to
    the struct's values.  Results go back after every ``ROWS_AT_ONCE`` rows, so a
    worker never holds those of a whole batch.
    """
    fields = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        of_row = worker(*args)
        for arrays in batches:
            for start in range(0, len(arrays[0]), ROWS_AT_ONCE):
                part = zip(*(array.slice(start, ROWS_AT_ONCE) for array in arrays))
                values = zip(*[of_row(*(value.as_py() for value in row)) for row in part])
                yield pa.StructArray.from_arrays(
                    [pa.array(column, kind.type) for column, kind in zip(values, fields)], fields=list(fields)
                )

    # A second column makes Spark hand over tuples of arrays, whatever their number.
    inputs = columns if len(columns) > 1 else [*columns, F.lit(None).cast("boolean")]
    return F.arrow_udf(run, schema)(*inputs)


def struct_of_text(text: Column, schema: str, worker: Callable[..., Callable[[bytes], tuple]], *args) -> Column:
    """Like :func:`struct_of_row` for one text, given as UTF-8 bytes; a null text counts as empty."""

    def of_text(*args) -> Callable[..., tuple]:
        inner = worker(*args)
        return lambda text, _: inner(text)

    return struct_of_row([F.coalesce(text.cast("binary"), F.lit(b""))], schema, of_text, *args)
