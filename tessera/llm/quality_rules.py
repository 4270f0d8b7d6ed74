"""Quality rules for documents, and for the hosts they come from.

A document fails on its own when it is short or repeats itself. Failures are then summed by
host, each host's failure rate is drawn toward the rate usual among hosts by a beta prior
fitted to all of them, and the documents of hosts that still fail too often go as well.
Everything here is column expressions and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import read_table, run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.8  # share of failing documents above which a host is rejected
WINDOW = 3  # words in a repeated window
_PLACE_BITS = 28  # a text may have 2^28 words


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than white space; none for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.filter(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _has_equal_neighbour(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items of a sorted array whose key equals that of the one before or after."""
    return F.filter(items, lambda x, i: F.coalesce(key(x) == key(F.get(items, i - 1)), F.lit(False))
                    | F.coalesce(key(x) == key(F.get(items, i + 1)), F.lit(False)))


def repeated_words(w: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text, the first
    time included.

    Window hashes are sorted with their places packed into the low bits; neighbours that
    agree in the high bits are compared again on the full hash."""
    low = (1 << _PLACE_BITS) - 1

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, g: total + g)

    def from_hashes(h: Column) -> Column:
        packed = F.transform(h, lambda x, i: x.bitwiseAND(~low).bitwiseOR(i.cast("bigint")))
        likely = let(F.array_sort(packed), lambda s: _has_equal_neighbour(s, lambda x: F.shiftright(x, _PLACE_BITS)))
        exact = F.transform(likely, lambda x: let(x.bitwiseAND(low).cast("int"),
                                                  lambda p: F.struct(F.get(h, p).alias("h"), p.alias("p"))))
        same = let(F.array_sort(exact), lambda s: _has_equal_neighbour(s, lambda x: x["h"]))
        return let(F.array_sort(F.transform(same, lambda x: x["p"])), covered)

    windows = F.transform(F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
                          lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]))
    return let(windows, from_hashes)


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    filled = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return let(F.transform(filled, lambda x: F.xxhash64(x)), lambda h: F.size(h) - F.size(F.array_distinct(h)))


def measures(text: Column) -> Column:
    """A struct of a text's word count, characters in words, symbols, repeated lines and
    repeated words."""
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("bigint").alias("n_symbols"),
        repeated_lines(text).cast("bigint").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def fails(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def host_rates(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """(host, documents, failures, rate) with rates drawn toward those of all hosts.

    The prior's mean is the mean rate of hosts; its weight, in documents, comes from how far
    rates spread beyond what chance gives hosts of their size. Null hosts are left out."""
    hosts = (judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host"))
             .agg(F.count("*").alias("documents"), F.sum(F.col(failed_col).cast("bigint")).alias("failures")))
    raw = F.col("failures") / F.col("documents")
    mean, variance, inverse = hosts.agg(F.avg(raw), F.coalesce(F.var_samp(raw), F.lit(0.0)), F.avg(1 / F.col("documents"))).first()
    mean, noise = mean or 0.0, (mean or 0.0) * (1 - (mean or 0.0))
    beyond_chance = (variance or 0.0) - noise * (inverse or 0.0)
    weight = max(noise / beyond_chance - 1, 1.0) if beyond_chance > noise * 1e-6 else 1e6
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """(id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    host_rate, kept) per row of ``docs``.

    ``base_failed`` marks texts of under 50 words and texts of which more than half the words
    lie in repeated windows; ``kept`` asks in addition that the host's rate of failures isn't
    above MAX_HOST_RATE. Null and blank texts have no words and fail. A null host has no rate
    and rejects nothing. Repeated rows count one by one; other columns are not read."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "quality_rules")
    measured = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m"))
    measured.select("id", "host", "m.*").withColumn("base_failed", fails(F.col("n_words"), F.col("n_repeat_words"))).write.parquet(
        f"{folder}/documents")
    judged = spark.read.parquet(f"{folder}/documents")
    host_rates(judged, "host", "base_failed").select("host", "rate").write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts")  # a stored table: its size tells Spark how to join it
    kept = ~F.col("base_failed") & (F.coalesce("rate", F.lit(0.0)) <= MAX_HOST_RATE)
    return judged.join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rate").alias("host_rate"), kept.alias("kept"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass both the document and the host rules, all columns.

    The document rules, by far the costliest step, run once: their verdicts are stored beside the
    rows that pass, and host rates then read nothing but hosts and verdicts."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "quality_filter")
    failed = let(words(F.col(text_col)), lambda w: fails(F.size(w).cast("bigint"), repeated_words(w)))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    (docs.select(F.col(host_col).alias("host"), failed.alias("failed"), row.alias("row"))
     .withColumn("row", F.when(~F.col("failed"), F.col("row"))).write.parquet(f"{folder}/judged"))
    judged = spark.read.parquet(f"{folder}/judged")
    host_rates(judged, "host", "failed").where(F.col("rate") > MAX_HOST_RATE).select("host").write.parquet(f"{folder}/rejected")
    rejected = spark.read.parquet(f"{folder}/rejected")
    return judged.where(~F.col("failed")).join(rejected, "host", "left_anti").select("row.*")


def corpus_quality(spark, base: str) -> DataFrame:
    """Quality measures and verdicts of the ``documents`` table."""
    return judge_documents(read_table(spark, base, "documents"))
