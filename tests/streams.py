"""Helpers that lay a table out as several files, to drive streams batch by batch."""

from __future__ import annotations

import os
import shutil


def split_table(spark, src_base: str, table: str, dst_base: str, parts: int, extra_tables=()) -> list[str]:
    """Writes ``table`` as ``parts`` Parquet files into a staging folder and returns their
    paths, so a test can move them into ``dst_base/table.parquet/`` one at a time. Other
    tables are copied as they are."""
    staging = os.path.join(dst_base, "_staging", table)
    df = spark.read.parquet(f"{src_base}/{table}.parquet")
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(os.path.join(dst_base, f"{table}.parquet"), exist_ok=True)
    for t in extra_tables:
        shutil.copy(f"{src_base}/{t}.parquet", os.path.join(dst_base, f"{t}.parquet"))
    return [os.path.join(staging, f) for f in files]


def publish(files: list[str], dst_base: str, table: str) -> None:
    for f in files:
        shutil.copy(f, os.path.join(dst_base, f"{table}.parquet", os.path.basename(f)))
