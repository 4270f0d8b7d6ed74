"""Mixing sources of documents to target weights by Pareto order sampling.

A source that should give e times its words gives every document floor(e) times for certain.
The rest is a sample without replacement: each document draws a uniform number U and is
ranked by the odds of U divided by the odds of its inclusion; the lowest ranks are taken until
the source's words are used up. Two counts over rank cells find the last rank taken, so no source
is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import read_table, run_dir

CELLS = 4096  # rank cells per source
MAX_EPOCHS = 3  # a document is taken at most so often
CYCLE = (1, 2, 3)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """``sources`` (a row each) with weights that repeat in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), F.pmod(place, F.lit(len(cycle)))).cast("double"))


def targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): the total size shared by weight, where
    a source stops at ``max_epochs`` times its size and the others share what is left.

    In the order of cap by weight, the sources that stop come first; the first that doesn't
    fixes the level, the target per unit of weight, of all that follow. One row per source
    passes through here."""
    cap = F.col("source_size") * max_epochs
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.coalesce(left, F.sum("source_size").over(everything)) / weights
    stops = cap <= level * F.col("weight")
    levels = sources.withColumn("_level", F.when(~stops, level)).withColumn("_place", F.row_number().over(order))
    fixed = F.min(F.when(F.col("_level").isNotNull(), F.struct("_place", "_level"))).over(everything)["_level"]
    return levels.withColumn("target", F.least(cap.cast("double"), F.coalesce(fixed * F.col("weight"), cap.cast("double")))).drop(
        "_level", "_place")


def _rank(id_col: str, preference: Column, seed: int) -> Column:
    """Where a document stands in its source's Pareto order, from 0 to 1. The odds of inclusion
    are the document's preference times a factor that its whole source shares, so dividing by
    the preference alone gives the same order."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(1 << 53)
    odds = u / (1 - u) / preference
    return odds / (1 + odds)


def sampling_plan(sized: DataFrame, weights: DataFrame | None, max_epochs: int) -> DataFrame:
    """One row per source: how often all its documents are taken, and up to which rank they are
    taken once more. ``sized`` is a stored table of (id, source, size, rank)."""
    spark, folder = sized.sparkSession, run_dir(sized.sparkSession, "mixing_plan")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cyclic_weights(sources)
    else:
        w = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double"))
        weighted = sources.join(w, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").fillna(1e-9, ["weight"])
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shared = (targets(weighted, max_epochs).withColumn("whole", F.floor(epochs + 1e-12))
              .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))
    shared.write.parquet(f"{folder}/targets")
    shared = spark.read.parquet(f"{folder}/targets")
    keyed = shared.select(F.col("source").alias("_s"), "rest")

    def matches(df: DataFrame) -> Column:
        return df["source"].eqNullSafe(F.col("_s"))

    # the cell in which the running total passes the rest, and the total before it
    cells = sized.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    passed = cells.withColumn("upto", running)
    last = (passed.join(keyed, matches(passed)).where(F.col("upto") > F.col("rest"))
            .groupBy("source").agg(F.min(F.struct("cell", (F.col("upto") - F.col("words")).alias("before"), "rest")).alias("c"))
            .select(F.col("source").alias("_s"), F.col("c.cell").alias("cut_cell"), F.col("c.before").alias("before"),
                    F.col("c.rest").alias("rest")))
    last.write.parquet(f"{folder}/cells")
    last = spark.read.parquet(f"{folder}/cells")

    # within that cell, the last document that still fits
    inside = sized.join(last, matches(sized) & (sized["cell"] == F.col("cut_cell")))
    order = Window.partitionBy("source").orderBy("rank", "id")
    fitted = (inside.withColumn("upto", F.col("before") + F.sum("size").over(order))
              .where(F.col("upto") <= F.col("rest")).groupBy("source")
              .agg(F.max(F.struct("rank", "id")).alias("cut"), F.max("upto").alias("upto"))
              .select(F.col("source").alias("_f"), "cut", "upto"))
    cuts = (last.join(fitted, F.col("_s").eqNullSafe(F.col("_f")), "left")
            .select("_s", "cut_cell", "cut", (F.col("rest") - F.coalesce("upto", "before")).alias("gap")))
    cuts.write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")

    # what is missing then is less than the next document: the one that fits it best fills it
    after = sized.join(cuts, matches(sized)).where(~_once_more() & (F.abs(F.col("size") - F.col("gap")) < F.col("gap")))
    filler = (after.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("miss"), "rank", "id")).alias("m"))
              .select(F.col("source").alias("_g"), F.col("m.id").alias("filler")))
    plan = (shared.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left")
            .join(filler, F.col("source").eqNullSafe(F.col("_g")), "left")
            .select("source", "source_size", "target", "whole", "rest", "cut_cell", "cut", "filler"))
    plan.write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def _once_more() -> Column:
    """Whether a ranked document lies before its source's cut."""
    return (F.col("cell") < F.col("cut_cell")) | F.coalesce(
        (F.col("cell") == F.col("cut_cell")) & (F.struct("rank", "id") <= F.col("cut")), F.lit(False))


def _with_copies(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns and ``copies``. ``ranked`` has source, id, rank and cell."""
    p = plan.withColumnRenamed("source", "_s")
    more = (F.col("rest") > 0) & (F.col("cut_cell").isNull() | _once_more() | F.coalesce(F.col("id") == F.col("filler"), F.lit(False)))
    return ranked.join(p, ranked["source"].eqNullSafe(p["_s"])).withColumn(
        "copies", (F.col("whole") + F.when(more, 1).otherwise(0)).cast("int"))


def _ranked(docs: DataFrame, id_col: str, source_col: str, text_col: str, preference_col: str | None, seed: int) -> DataFrame:
    preference = F.col(preference_col) if preference_col else F.lit(1.0)
    return (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        _rank(id_col, preference, seed).alias("rank"))
            .withColumn("cell", F.least(F.floor(F.col("rank") * CELLS), F.lit(CELLS - 1)).cast("int")))


def mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", preference_col: str | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """(id_col, size, source_size, target, copies, taken) per row of ``docs``.

    ``size`` is a text's number of words (null and blank: 0), ``target`` the words its source
    should give, ``copies`` how often the mix takes the document and ``taken`` the words that
    makes. ``weights`` is (source, weight); without it weights 1, 2, 3 repeat over the sources in
    order. The mix is as large as all documents together, and no source gives more than
    ``max_epochs`` times its size. ``preference_col`` (positive) makes documents likelier in the
    fractional part. Each source ends within half a document of its target. Null sources form one source;
    rows that repeat an id are taken or left together; equal input and seed give equal output."""
    folder = run_dir(docs.sparkSession, "mixing")
    _ranked(docs, id_col, source_col, text_col, preference_col, seed).write.parquet(folder)
    sized = docs.sparkSession.read.parquet(folder)
    return _with_copies(sized, sampling_plan(sized, weights, max_epochs)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text", max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The mixed documents themselves, each as often as it is taken, all columns. Only the plan,
    a row per source, is joined to the texts."""
    folder = run_dir(docs.sparkSession, "mixing")
    _ranked(docs, id_col, source_col, text_col, None, seed).write.parquet(folder)
    plan = sampling_plan(docs.sparkSession.read.parquet(folder), weights, max_epochs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(id_col).alias("id"),
                       F.col(source_col).alias("source"), _rank(id_col, F.lit(1.0), seed).alias("rank"))
    rows = rows.withColumn("cell", F.least(F.floor(F.col("rank") * CELLS), F.lit(CELLS - 1)).cast("int"))
    return (_with_copies(rows, plan).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*"))


def corpus_mix(spark, base: str) -> DataFrame:
    """The mix of the ``documents`` table by sources."""
    return mix(read_table(spark, base, "documents"))
