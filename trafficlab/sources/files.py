"""Plain files and literal data as DataFrames with declared schemas.

* ``read_lines``: one row per line of text files (``value``); CR LF and LF
  both end a line.
* ``read_delimited``: headerless delimited files with a declared schema,
  never inferred.  Spark's CSV reader honours quotes and reads an empty field
  as null.  Rows that do not fit the schema (too few or too many fields, a
  value of the wrong type) fail the job by default (``on_malformed="fail"``)
  or are dropped (``"drop"``); the check is a filter over whole rows, so it
  holds for every action, counts included.
* ``split_lines``: the same for plain separated lines without quoting, which
  keeps every field as written and gives the malformed lines back.
* ``from_rows`` and ``from_range`` build small tables from literals; a range
  includes its end (``from_range(1, 5)`` gives 1 to 5).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_tl_corrupt"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   on_malformed: str = "fail") -> DataFrame:
    """Headerless ``sep``-separated files under ``path`` read with ``schema``."""
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    df = (spark.read.schema(with_corrupt)
               .option("sep", sep).option("header", "false")
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
               .csv(path))
    raw = F.col(_CORRUPT)
    # The check names every column, so the parser reads whole rows even when a
    # later step needs few columns (a count); the length is never negative.
    whole_row = F.length(F.concat_ws("|", *[F.col(f.name).cast("string") for f in schema.fields])) >= 0
    if on_malformed == "drop":
        kept = raw.isNull() & whole_row
    else:
        kept = F.when(raw.isNotNull(), F.raise_error(F.concat(F.lit("malformed row: "), raw))).isNull() & whole_row
    return df.where(kept).drop(_CORRUPT)


def split_lines(lines: DataFrame, schema: T.StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """(rows of ``schema``, malformed lines) of a ``value`` column, fields taken by position.

    Nothing is trimmed or unquoted; an empty field is the empty text, or null in
    a column of another type.  A line is malformed if it has too few or too many
    fields, or one that is not of its column's type.
    """
    part = F.split(F.col("value"), re.escape(sep), -1)
    fields = [F.get("_part", F.lit(i)) for i in range(len(schema.fields))]
    typed = [text.try_cast(field.dataType).alias(field.name) for text, field in zip(fields, schema.fields)]
    fits = F.size("_part") == len(schema.fields)
    for text, value in zip(fields, typed):
        fits = fits & ((text == "") | value.isNotNull())
    parted = lines.select("value", part.alias("_part"))
    fits = F.coalesce(fits, F.lit(False))
    return parted.where(fits).select(*typed), parted.where(~fits).select("value")


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def from_range(spark: SparkSession, start: int, end: int, slices: int | None = None,
               name: str = "v") -> DataFrame:
    """Integers ``start`` to ``end`` inclusive in ``slices`` partitions."""
    return spark.range(start, end + 1, 1, slices).select(F.col("id").alias(name))
