"""Splitting text into lines and space-separated tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_lines(text: Column) -> Column:
    """Lines of a text, cut at every U+000A; every piece is kept, empty ones included."""
    return F.split(text, "\n", -1)


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every single space, with the tokenizer rules of
    ``String.split(" ")``: trailing empty tokens are dropped while leading and inner empty
    tokens stay; an empty line is one empty token and a line of only spaces has none."""
    stripped = F.rtrim(line)  # spaces only, also before a final carriage return
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def split_fields(line: Column, sep_regex: str) -> Column:
    """Fields of a delimited line with every separator honoured (trailing empty fields
    kept), for formats where field positions are fixed."""
    return F.split(line, sep_regex, -1)
