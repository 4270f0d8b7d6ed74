"""URL filtering by rules, and by path templates that are learnt from what the rules decide.

Per host, the paths of all pages form a tree of segments. Going down from the root, segments that
vary (those with digits, and those that few of their parent's pages have) become a wildcard, and
siblings that the rules block at rates too alike to tell apart become one branch. A leaf is a
template such as ``/en/*``. Its purity is the share of blocked pages among those that rules decide,
smoothed towards that of the same path on all hosts, and that towards the share among all pages, so
hosts without a decided page are judged by what like paths are elsewhere. Pages that no rule fits get
the verdict of their template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import read_table, run_dir

DEPTH = 6  # segments of a path that have a branch of their own; what follows them is one more wildcard
LEAST_PAGES = 20  # pages of a segment that is no wildcard
LEAST_SHARE = 0.02  # of the parent's pages; so a branch has at most 50 named ones below it
ALIKE = 2.0  # standard errors between the blocked shares of siblings that stay apart
SMOOTHING = 10.0  # decided pages that the wider template counts for
WILDCARD = "*"

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of the path) that fits, or null. A rule's host stands for
    its subdomains too."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit("." + own))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, rule).otherwise(found)
    return found


def _shape(path: Column) -> Column:
    """The path's segments, with a wildcard for those that hold a digit and one for all below DEPTH."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    named = F.transform(F.slice(segments, 1, DEPTH), lambda s: F.when(s.rlike("[0-9]"), WILDCARD).otherwise(s))
    return F.when(F.size(segments) > DEPTH, F.concat(named, F.array(F.lit(WILDCARD)))).otherwise(named)


def _templates(branches: DataFrame, folder: str) -> DataFrame:
    """(host, shape, path, template) for all (host, shape, pages, decided, blocked): the path with its
    wildcards, and the template, in which like siblings are one branch."""
    spark = branches.sparkSession
    tree = branches.withColumn("path", F.array().cast("array<string>")).withColumn("template", F.array().cast("array<string>"))
    for depth in range(DEPTH):
        segment = F.get("shape", F.lit(depth))
        level = tree.withColumn("segment", segment)
        children = (level.where("segment is not null").groupBy("host", "template", "segment")
                    .agg(F.sum("pages").alias("pages"), F.sum("decided").alias("decided"), F.sum("blocked").alias("blocked")))
        parents = children.groupBy("host", "template").agg(F.sum("pages").alias("all"))
        enough = (F.col("segment") != WILDCARD) & (F.col("pages") >= F.greatest(F.lit(LEAST_PAGES), F.col("all") * LEAST_SHARE))
        named = children.join(parents, ["host", "template"]).where(enough)
        # siblings in the order of their blocked share; at most 1 / LEAST_SHARE of them
        siblings = Window.partitionBy("host", "template").orderBy("share", "segment")
        share = F.when(F.col("decided") > 0, F.col("blocked") / F.col("decided"))
        before, n = F.lag("share").over(siblings), F.lag("decided").over(siblings)
        pooled = (F.col("blocked") + before * n + 1) / (F.col("decided") + n + 2)
        apart = F.abs(F.col("share") - before) > ALIKE * F.sqrt(pooled * (1 - pooled) * (1 / F.col("decided") + 1 / n))
        # a branch without decided pages is like no other
        grouped = (named.withColumn("share", share).withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
                   .withColumn("branch", F.sum("new").over(siblings)))
        together = Window.partitionBy("host", "template", "branch")
        names = grouped.select("host", "template", "segment", F.array_join(F.array_sort(F.collect_list("segment").over(together)), "|").alias("name"))
        tree = (level.join(names, ["host", "template", "segment"], "left")
                .select("host", "shape", "pages", "decided", "blocked",
                        F.when(F.col("segment").isNull(), F.col("path"))
                        .otherwise(F.concat("path", F.array(F.when(F.col("name").isNull(), WILDCARD).otherwise(F.col("segment"))))).alias("path"),
                        F.when(F.col("segment").isNull(), F.col("template"))
                        .otherwise(F.concat("template", F.array(F.coalesce("name", F.lit(WILDCARD))))).alias("template")))
        tree.write.parquet(f"{folder}/level-{depth}")
        tree = spark.read.parquet(f"{folder}/level-{depth}")
        if tree.where(F.size("shape") > depth + 1).isEmpty():
            break
    return tree


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id_col, host, path, rule, verdict, template, purity) per row.

    ``rules`` map a host and start of a path, such as ``example.org/news/``, to ``allow`` or ``block``; the
    longest that fits decides. Other pages are blocked if the smoothed share of blocked pages in
    their template, ``purity``, is above one half. Without any decided page all are allowed.

    Null URLs and those without ``://`` have an empty host and path. Repeated rows are judged
    alike and count each; other columns are not read. ``rules`` become one expression, so
    they are meant to be hundreds at most."""
    spark = pages.sparkSession
    folder = run_dir(spark, "judge_urls")
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    decided = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    known = (parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("decided", decided)
             .withColumn("shape", _shape(F.col("path"))))
    counted = known.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("decided").alias("decided"),
                                                 F.count_if(F.col("decided") == "block").alias("blocked"))
    counted.write.parquet(f"{folder}/shapes")
    tree = _templates(spark.read.parquet(f"{folder}/shapes"), folder)

    blocked, of = F.sum("blocked"), F.sum("decided")
    overall = tree.agg(blocked, of).first()  # two numbers
    usual = (overall[0] or 0) / max(overall[1] or 0, 1)
    everywhere = tree.groupBy("path").agg(((blocked + SMOOTHING * usual) / (of + SMOOTHING)).alias("wider"))
    # a branch of several siblings has the mean of what their paths are elsewhere
    own = (tree.join(everywhere, "path").groupBy("host", "template")
           .agg(((blocked + SMOOTHING * F.sum(F.col("wider") * F.col("pages")) / F.sum("pages")) / (of + SMOOTHING)).alias("purity")))
    judged = tree.select("host", "shape", "template").join(own, ["host", "template"])
    verdict = F.coalesce("decided", F.when(F.col("purity") > 0.5, "block").otherwise("allow"))
    return known.join(judged, ["host", "shape"]).select(
        id_col, "host", known["path"], "rule", verdict.alias("verdict"), F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")


def corpus_urls(spark, base: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` table."""
    return judge_urls(read_table(spark, base, "pages"), RULES)
