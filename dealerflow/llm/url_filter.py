"""URL filter: rules first, then the ratio of two character language models.

URLs that a rule allows or blocks teach two Markov models of variable order.  A character's
probability after the ``ORDER`` characters before it is smoothed with that after one character
fewer, and so on down to no context; contexts never seen count for nothing.  A URL's score is the
mean over its characters of the log-likelihood difference between the allowed and the blocked
model.  The threshold is calibrated halfway between the mean scores of both classes.

All of it is DataFrame functions.  Character counts are summed before they are shuffled, and both
models become one table of differences, one row for each distinct run of ``ORDER`` + 1 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut

ORDER = 4
SMOOTHING = 2.0
ALPHABET = 256

#: Rules of the page filter: host and path prefix, and what becomes of the pages that fit.
PAGE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def host_of(url: Column) -> Column:
    """Lower-case host: what follows ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Struct (``length``, ``rule``, ``verdict``) of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    fits = []
    for rule, verdict in rules.items():
        domain, slash, rest = rule.partition("/")
        fit = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _runs(urls: DataFrame, *carried: str) -> DataFrame:
    """One row for each character of each ``url``: the character with the ``ORDER`` before it, as ``run``."""
    padded = F.concat(F.lit("\x02" * ORDER), F.lower("url"), F.lit("\x03"))
    return urls.select(*carried, padded.alias("padded")).select(
        *carried, F.explode(F.transform(F.sequence(F.lit(1), F.length("padded") - ORDER), lambda i: F.substring(F.col("padded"), i, F.lit(ORDER + 1)))).alias("run")
    )


def difference_table(urls: DataFrame) -> DataFrame:
    """(``run``, ``difference``) for every run in ``urls`` (``url``, ``verdict``).

    ``difference`` is the log-probability of the run's last character after the others under
    the URLs with verdict ``allow`` minus that under those with ``block``.
    """
    count = lambda v: F.count(F.when(F.col("verdict") == v, 1))
    runs = cut(_runs(urls, "verdict").groupBy("run").agg(count("allow").alias("a"), count("block").alias("b")))
    levels = cut(runs.select("run", "a", "b", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("k")).select(
        "run", "a", "b", "k", F.expr("right(run, k + 1)").alias("seen"), F.expr(f"substring(run, {ORDER + 1} - k, k)").alias("context")
    ))
    total_a, total_b = runs.agg(F.sum("a"), F.sum("b")).first()
    seen = levels.groupBy("k", "seen").agg(F.sum("a").alias("seen_a"), F.sum("b").alias("seen_b"))
    contexts = levels.filter("k > 0").groupBy("k", "context").agg(F.sum("a").alias("context_a"), F.sum("b").alias("context_b"))
    # The empty context is every run's: its sums are known, and a key that meets nothing spreads its rows.
    place = F.when(F.col("k") > 0, F.col("context")).otherwise(F.concat(F.lit("\x00"), "run"))
    joined = (
        levels.select("run", "k", "seen", place.alias("context"))
        .join(cut(seen), ["k", "seen"]).join(cut(contexts), ["k", "context"], "left")
        .groupBy("run").agg(F.array_sort(F.collect_list(F.struct("k", "seen_a", "seen_b", "context_a", "context_b"))).alias("levels"))
    )

    def probability(side: str, total: int) -> Column:
        def deeper(below: Column, level: Column) -> Column:
            return F.when(level["k"] == 0, (level[f"seen_{side}"] + 1) / F.lit(float(total + ALPHABET))).otherwise(
                (level[f"seen_{side}"] + SMOOTHING * below) / (level[f"context_{side}"] + SMOOTHING)
            )
        return F.aggregate("levels", F.lit(0.0), deeper)

    return joined.select("run", (F.log(probability("a", total_a or 0)) - F.log(probability("b", total_b or 0))).alias("difference"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (``allow`` or
    ``block``) and ``score`` (mean log-likelihood difference, null without URL).  Rows without URL,
    and all that no rule decides while either class is empty, are allowed.  Equal URLs are
    scored once.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    urls = cut(parts.filter("url is not null").groupBy("url").agg(F.first("fit.verdict").alias("verdict")))
    scored = cut(_runs(urls, "url", "verdict").join(cut(difference_table(urls)), "run").groupBy("url", "verdict").agg(F.avg("difference").alias("score")))
    means = {r.verdict: r.mean for r in scored.filter("verdict is not null").groupBy("verdict").agg(F.avg("score").alias("mean")).collect()}
    threshold = F.lit(sum(means.values()) / 2 if len(means) == 2 else float("-inf"))
    judged = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return parts.join(scored.select("url", "score"), "url", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", judged).alias("verdict"), "score"
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the URLs of the folder's ``pages``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), PAGE_RULES)
