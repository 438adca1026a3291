"""Secret scan over versions of texts, with a ledger that holds what was found in each distinct text.

A version is a path and a text. Texts are addressed by their SHA-256. Only texts that the ledger does not yet hold for
the present rules are scanned, each once; findings are then joined back to every path that ever held the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.session import fresh_path
from drivefleet.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds spans; those whose ``group`` is shorter than ``least`` characters are dropped afterwards."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("platform_token", "(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,})"),
)
RULES_VERSION = 1
LEDGER_SCHEMA = "blob binary, rules_version int, spans array<struct<start:bigint,kind:int,stop:bigint>>"


def _hits(text: Column, place: int, rule: SecretRule) -> Column:
    """For each match: the rule's place, the characters between the last match and this one, its length, and whether it counts."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    named = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(
        F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("hit"), named.alias("named")
    )
    described = F.transform(
        parts,
        lambda p: F.struct(
            F.lit(place).alias("kind"),
            F.length(p["gap"]).cast("long").alias("gap"),
            F.length(p["hit"]).cast("long").alias("size"),
            (F.length(p["named"]) >= rule.least).alias("counts"),
        ),
    )
    none = F.array().cast("array<struct<kind:int,gap:bigint,size:bigint,counts:boolean>>")
    return F.when(text.rlike(rule.pattern), described).otherwise(none)


def scan(blobs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(blob, spans) of each row of ``blobs`` (blob, text): spans in characters, by start and then by order of the rules."""
    hits = F.flatten(F.array(*(_hits(F.col("text"), k, rule) for k, rule in enumerate(rules))))
    rows = blobs.select("blob", F.posexplode_outer(hits).alias("place", "hit")).select("blob", "place", "hit.*")
    before = Window.partitionBy("blob", "kind").orderBy("place")
    ends = rows.withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(before))
    span = F.when(F.col("counts"), F.struct((F.col("stop") - F.col("size")).alias("start"), "kind", "stop"))
    return ends.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan_versions(
    versions: DataFrame, ledger: str, path: str, text: str, rules: tuple[SecretRule, ...] = RULES, version: int = RULES_VERSION
) -> DataFrame:
    """(path, spans) for every row of ``versions``; the table at ``ledger`` gains what had to be scanned.

    ``version`` names the rules: a new one makes every text unseen again. The ledger is appended to in one commit, so a
    failed run leaves it as it was. A null text is empty. Null and repeated paths pass through.
    """
    spark = versions.sparkSession
    named = versions.select(path, F.coalesce(text, F.lit("")).alias("text"))
    named = named.withColumn("blob", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    # An empty commit makes sure that there is a ledger to read.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules_version") == version)
    unseen = named.groupBy("blob").agg(F.first("text").alias("text")).join(seen.select("blob"), "blob", "left_anti")
    scanned = scan(unseen, rules).select("blob", F.lit(version).alias("rules_version"), "spans")
    scanned.write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules_version") == version)
    held = known.where(F.size("spans") > 0).select("blob", "spans")
    empty = F.array().cast("array<struct<start:bigint,kind:int,stop:bigint>>")
    return named.select(path, "blob").join(held, "blob", "left").select(path, F.coalesce("spans", empty).alias("spans"))


def _listed(spans: Column, rules: tuple[SecretRule, ...]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def _count(kind: int) -> Column:
    """Spans of one kind. Spark would take a second parameter of the function as the span's place in the array."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = scan_versions(read_table(spark, root, "documents"), fresh_path(spark, "secret-ledger"), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    counts = [_count(k).alias(f"n_{rule.kind}") for k, rule in enumerate(BASE_RULES)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base, RULES).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans"), RULES).alias("spans")
    )
