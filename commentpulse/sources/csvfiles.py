"""The comment CSV dump: reading and writing CSV datasets of comment records.

The files are UTF-8 with a header line, quoted fields, doubled quotes and
line breaks inside quoted fields.  Every value is read as text, exactly:
leading and trailing spaces, CR and LF inside fields are kept, and an empty
cell reads as null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reader and writer options that make a CSV dataset round-trip exactly.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_fields(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The header's columns of every record, for jobs that need no record numbers; parses each file once."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


def read_comment_csv(
    spark: SparkSession, path: str | list[str], store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``file_name, record_no`` and the header's columns of every record.

    ``file_name`` is the base name of the record's file and ``record_no`` its
    0-based position in that file.  A file with multi-line fields cannot be
    split, so Spark reads each file sequentially inside one task: an id taken
    right at the scan rises by one per record within a file, and the record
    number is that id minus the file's first id.  Files of the same name in
    different folders are numbered apart.

    Each use of the result parses the files twice, one task a file, or once if
    it leaves out ``record_no``.  A job that uses it more than once passes
    ``store``, which writes the parsed records and returns the written copy:
    the files are then parsed once, and all else is read from that copy.
    """
    raw = read_fields(spark, path)
    fields = raw.columns
    tagged = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_rid"),
        *fields,
    )
    if store:
        tagged = store(tagged)
    firsts = tagged.groupBy("_path").agg(F.min("_rid").alias("_first"))
    # One row a file: sent to every task, so that records are not shuffled.
    numbered = tagged.join(F.broadcast(firsts), "_path", "left")
    return numbered.select("file_name", (F.col("_rid") - F.col("_first")).alias("record_no"), *fields)


def blank_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` with empty strings turned into nulls; other columns unchanged."""
    return df.select(
        *[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def write_comment_csv(df: DataFrame, path: str, quote_all: bool = True, compression: str = "none") -> None:
    """Overwrite ``path`` with ``df`` as CSV, a header first in each part file.

    Null and empty strings are both written as empty cells; every other value
    is written exactly, so reading the folder back with
    :func:`read_comment_csv` returns the same text, whatever the ``compression``.
    """
    string_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    out = blank_to_null(df, string_cols)
    writer = out.write.mode("overwrite").options(**CSV_OPTIONS)
    writer.option("quoteAll", "true" if quote_all else "false").csv(path, compression=compression)
