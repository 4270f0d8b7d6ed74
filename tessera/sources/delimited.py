"""Delimited text by field position: no quoting, no header, fields picked by index and cast.
Short or malformed lines give NULLs rather than failing the job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_delimited(lines: DataFrame, sep: str, fields: list[tuple[str, int, str]], line_col: str = "value") -> DataFrame:
    """Columns ``name`` = field ``position`` of each line split at every ``sep`` (a literal
    string), cast to ``type`` with ``try_cast``."""
    parts = F.split(F.col(line_col), re.escape(sep), -1)
    return lines.select(*[F.get(parts, pos).try_cast(typ).alias(name) for name, pos, typ in fields])


def read_delimited(spark: SparkSession, path: str, sep: str, fields: list[tuple[str, int, str]]) -> DataFrame:
    """Reads text files at ``path`` (lines cut at U+000A) and parses them by position."""
    return parse_delimited(spark.read.option("lineSep", "\n").text(path), sep, fields)


def write_delimited(df: DataFrame, path: str, sep: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Writes each row as one line of its columns' text joined by ``sep``, NULL as an empty
    field."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value")
    w = df.select(line).write.mode(mode).option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    w.text(path)
