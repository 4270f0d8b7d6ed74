"""Members as multi-level delimited text: fields by ',', array items by ':', map entries by
'#' with key and value by ':', struct members by ':'. A null or empty value is an empty
field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_nested_text(members: DataFrame) -> DataFrame:
    """One ``value`` line per member: id, name, subjects, family_members, info."""
    entries = F.transform(F.map_entries("family_members"), lambda e: F.concat_ws(":", e["key"], e["value"]))
    info = F.when(F.col("info").isNotNull(), F.concat_ws(":", *[F.coalesce(F.col(f"info.{c}").cast("string"), F.lit(""))
                                                             for c in ["age", "sex", "addr"]]))
    fields = [F.col("member_id").cast("string"), F.col("name"), F.array_join("subjects", ":"),
              F.array_join(entries, "#"), info]
    return members.select(F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields]).alias("value"))


def parse_nested_text(lines: DataFrame) -> DataFrame:
    """Typed rows back from ``to_nested_text`` lines: empty array/map fields become empty
    collections, an empty info field a null struct, and empty parts of info nulls."""
    parts = F.split(F.col("value"), ",", -1)

    def field(i):
        return F.get(parts, i)

    def blank_to_null(c):
        return F.when(c != "", c)

    info_parts = F.split(field(4), ":", -1)
    info = F.when(field(4) != "", F.struct(
        blank_to_null(F.get(info_parts, 0)).try_cast("int").alias("age"),
        blank_to_null(F.get(info_parts, 1)).alias("sex"),
        blank_to_null(F.get(info_parts, 2)).alias("addr")))
    subjects = F.when(field(2) == "", F.array().cast("array<string>")).otherwise(F.split(field(2), ":", -1))
    fam = F.when(field(3) == "", F.create_map().cast("map<string,string>")).otherwise(
        F.map_from_entries(F.transform(F.split(field(3), "#", -1), lambda e: F.struct(
            F.substring_index(e, ":", 1).alias("key"),
            F.regexp_extract(e, r"(?s)^[^:]*:(.*)$", 1).alias("value")))))
    return lines.select(field(0).cast("bigint").alias("member_id"), field(1).alias("name"),
                        subjects.alias("subjects"), fam.alias("family_members"), info.alias("info"))
