"""URL filter: rules on hosts and paths, and a character language model for URLs that no rule covers.

URLs that the rules allow and block each train a Markov model of variable order: the chance of a character blends its
frequency after the last four, three, two and one characters. A URL without a rule is blocked when the mean log ratio of
the two models falls below a threshold, calibrated on labelled URLs that the counts leave out.

Counts are kept by the real characters, in a table that grows with the URLs. The chance of a character depends on it and the
four before it alone, so each such piece is scored once, however many URLs hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.llm.tables import stored
from drivefleet.sources.tables import read_table

ORDER = 4
BLEND = 2.0
ALPHABET = 64
HELD_OUT_FOLDS = 5
LOST_SHARE = 0.01


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z only) and path; both empty for a URL that is null or has no ``://``."""
    parts = "^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, "(?s)" + parts, k), F.lit("")) for k in (1, 2))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The (rule, verdict) of the longest rule that fits, else null."""
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _pieces(text: Column) -> Column:
    """For every character of ``text``, the ORDER characters before it and itself; ``^`` stands before the text."""
    padded = F.concat(F.lit("^" * ORDER), text)
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def piece_ratios(counts: DataFrame) -> DataFrame:
    """(piece, ratio): the log ratio of the chances of each piece's last character in allowed and in blocked URLs.

    ``counts`` has the columns piece, ``allow`` and ``block``. Shorter contexts are counted from its pieces, so pieces that
    no labelled URL holds get their chance from the longest context that one does.
    """
    # In turn for 0 to ORDER characters of context: the context alone, and with the character after it.
    parts = [F.substring("piece", ORDER + 1 - k, n) for k in range(ORDER + 1) for n in (k, k + 1)]
    named = F.array(*(F.concat(F.lit(f"{place}:"), part) for place, part in enumerate(parts)))
    rows = counts.select("piece", "allow", "block", F.posexplode(named).alias("place", "part"))
    totals = rows.groupBy("part").agg(F.sum("allow").alias("allowed"), F.sum("block").alias("blocked"))
    found = rows.select("piece", "place", "part").join(totals, "part").groupBy("piece").agg(
        F.sort_array(F.collect_list(F.struct("place", "allowed", "blocked"))).alias("n")
    )

    def chance(verdict: str) -> Column:
        blended = F.lit(1.0 / ALPHABET)
        for k in range(ORDER + 1):
            context, gram = (F.get("n", F.lit(2 * k + i))[verdict] for i in (0, 1))
            blended = (gram + BLEND * blended) / (context + BLEND)
        return blended

    return found.select("piece", (F.log(chance("allowed")) - F.log(chance("blocked"))).alias("ratio"))


def judged(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, log_ratio) for every row of ``pages``.

    The models read host, path and query string. ``log_ratio`` is null where a rule decides. The threshold blocks at most
    about one in a hundred of the allowed URLs held out from the counts; with no URL to learn either verdict from,
    everything without a rule is allowed, as is an empty or null URL. Null and repeated keys pass through; other columns are
    not read.
    """
    host, path = host_and_path(F.col(url))
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))
    parsed = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), F.concat(host, path, query).alias("text"))
    parsed = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT_FOLDS)) == 0
    parsed = parsed.withColumn("trains", F.col("found").isNotNull() & ~held_out).withColumn("row", F.monotonically_increasing_id())
    parsed = stored(parsed, "urls")
    pieces = parsed.select("row", "trains", "found.verdict", F.explode(_pieces(F.col("text"))).alias("piece"))
    counts = pieces.groupBy("piece").agg(
        *(F.count_if(F.col("trains") & (F.col("verdict") == verdict)).alias(verdict) for verdict in ("allow", "block"))
    )
    ratios = stored(piece_ratios(counts), "url-pieces")
    means = pieces.where("NOT trains").join(ratios, "piece").groupBy("row").agg(F.avg("ratio").alias("mean"))
    scored = stored(parsed.join(means, "row", "left").withColumn("mean", F.coalesce("mean", F.lit(0.0))), "url-ratios")
    trial = scored.where("NOT trains AND found IS NOT NULL").groupBy("found.verdict").agg(F.percentile_approx("mean", LOST_SHARE).alias("low"))
    low = {r.verdict: r.low for r in trial.collect()}
    threshold = min(low["allow"], 0.0) if len(low) == 2 else float("-inf")
    model = F.when(F.col("mean") < threshold, "block").otherwise("allow")
    return scored.select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", model).alias("verdict"), F.when(F.col("found").isNull(), F.col("mean")).alias("log_ratio"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judged(read_table(spark, root, "pages"))
