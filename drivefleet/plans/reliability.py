"""Reliability queries over the clean store (``smart_daily``-shaped readings).

Each query is a ``DataFrame -> DataFrame`` function plus a ``*_job(spark, root)``
that reads the clean table of a data folder. The ``*_SQL`` constants state the
same results in DuckDB SQL over a view named ``smart_daily``; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.functions.dates import format_day
from drivefleet.operators.cleaning import clean_readings
from drivefleet.operators.quantiles import approx_quantiles, exact_quantiles
from drivefleet.operators.rows import pick_row
from drivefleet.operators.shaping import global_row_number, top_k
from drivefleet.schemas import SUMMARY_COLUMNS
from drivefleet.plans.ingest import clean_raw_sql
from drivefleet.sources.tables import CLEAN_TABLE, RAW_TABLE, read_table

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("25th_percentile", "50th_percentile", "75th_percentile")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLEAN_TABLE)


# ---------------------------------------------------------------- vault-days with several failures


def daily_vault_failures(readings: DataFrame, lo: int = 2, hi: int = 4) -> DataFrame:
    """Vault-days whose summed failures lie in [lo, hi]; date rendered 'dd-MM-yyyy' last.

    Rows with failure 0 add nothing to a sum, so when ``lo >= 1`` they are
    filtered at the scan (pushed into Parquet) and only failure rows reach
    the shuffle on (date, vault_id).
    """
    rows = readings.select("date", "vault_id", "failure")
    if lo >= 1:
        rows = rows.where(F.col("failure") != 0)
    sums = rows.groupBy("date", "vault_id").agg(F.sum("failure").cast("bigint").alias("failures"))
    return sums.where(F.col("failures").between(lo, hi)).select(
        format_day("date").alias("date"), "vault_id", "failures"
    )


def daily_vault_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """``daily_vault_failures`` over the clean table of the data folder ``root``."""
    return daily_vault_failures(_clean(spark, root))


DAILY_VAULT_FAILURES_SQL = """
SELECT strftime(d, '%d-%m-%Y') AS date, vault_id, failures
FROM (SELECT date AS d, vault_id, CAST(SUM(failure) AS BIGINT) AS failures
      FROM smart_daily GROUP BY date, vault_id) s
WHERE failures BETWEEN 2 AND 4
"""


def preview_daily_vault_failures(readings: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` listed vault-days in calendar order (then vault id), as the job prints them."""
    rows = readings.select("date", "vault_id", "failure").where(F.col("failure") != 0)
    sums = rows.groupBy("date", "vault_id").agg(F.sum("failure").cast("bigint").alias("failures"))
    listed = sums.where(F.col("failures").between(2, 4))
    return top_k(listed, [F.col("date").asc(), F.col("vault_id").asc()], n).select(
        format_day("date").alias("date"), "vault_id", "failures"
    )


def preview_daily_vault_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """``preview_daily_vault_failures`` over the clean table of the data folder ``root``."""
    return preview_daily_vault_failures(_clean(spark, root))


PREVIEW_DAILY_VAULT_FAILURES_SQL = """
SELECT strftime(d, '%d-%m-%Y') AS date, vault_id, failures
FROM (SELECT date AS d, vault_id, CAST(SUM(failure) AS BIGINT) AS failures
      FROM smart_daily GROUP BY date, vault_id) s
WHERE failures BETWEEN 2 AND 4
ORDER BY d, vault_id LIMIT 20
"""


# ---------------------------------------------------------------- rankings


def top_failing_models(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` models with the most summed failures (zero-failure models take part);
    ties by model ascending. Partial sums per task keep the hot model cheap."""
    sums = readings.groupBy("model").agg(F.sum("failure").cast("bigint").alias("failures"))
    return top_k(sums, [F.col("failures").desc(), F.col("model").asc()], k)


def top_failing_models_job(spark: SparkSession, root: str) -> DataFrame:
    """``top_failing_models`` over the clean table of the data folder ``root``."""
    return top_failing_models(_clean(spark, root))


TOP_FAILING_MODELS_SQL = """
SELECT model, CAST(SUM(failure) AS BIGINT) AS failures
FROM smart_daily GROUP BY model ORDER BY failures DESC, model LIMIT 10
"""


def failing_vaults(readings: DataFrame) -> DataFrame:
    """Every vault with a failure row: summed failures and the sorted distinct models that failed.

    Rows with failure 0 change neither value, so only non-zero rows are read
    past the scan; the single shuffle is on vault_id over those rows.
    """
    rows = readings.select("vault_id", "model", "failure").where(F.col("failure") != 0)
    return (
        rows.groupBy("vault_id")
        .agg(
            F.sum("failure").cast("bigint").alias("failures"),
            F.sort_array(F.collect_set(F.when(F.col("failure") == 1, F.col("model")))).alias("list_of_models"),
            F.count_if(F.col("failure") == 1).alias("_failure_rows"),
        )
        .where(F.col("_failure_rows") > 0)
        .select("vault_id", "list_of_models", "failures")
    )


def top_failing_vaults(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vaults with the most failures, ties by vault_id, each with its failed models."""
    return top_k(failing_vaults(readings), [F.col("failures").desc(), F.col("vault_id").asc()], k)


def top_failing_vaults_job(spark: SparkSession, root: str) -> DataFrame:
    """``top_failing_vaults`` over the clean table of the data folder ``root``."""
    return top_failing_vaults(_clean(spark, root))


TOP_FAILING_VAULTS_SQL = """
SELECT vault_id,
       list_sort(list(DISTINCT model) FILTER (WHERE failure = 1)) AS list_of_models,
       CAST(SUM(failure) AS BIGINT) AS failures
FROM smart_daily GROUP BY vault_id
HAVING count(*) FILTER (WHERE failure = 1) > 0
ORDER BY failures DESC, vault_id LIMIT 10
"""


def vault_failure_ranking(readings: DataFrame) -> DataFrame:
    """Every vault, zero-failure vaults included, with its 1-based rank by failures desc, vault_id asc.

    Numbering runs over the per-vault sums (one row per vault, after partial
    aggregation) in blocks of one failure total and 1,024 consecutive vault
    ids, so no task numbers more than 1,024 vaults (see ``global_row_number``).
    """
    sums = readings.groupBy("vault_id").agg(F.sum("failure").cast("bigint").alias("failures"))
    return global_row_number(sums, [("failures", "desc"), ("vault_id", "asc")], "rank", split_width=1024)


def vault_failure_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """``vault_failure_ranking`` over the clean table of the data folder ``root``."""
    return vault_failure_ranking(_clean(spark, root))


VAULT_FAILURE_RANKING_SQL = """
SELECT vault_id, failures,
       CAST(row_number() OVER (ORDER BY failures DESC, vault_id) AS BIGINT) AS rank
FROM (SELECT vault_id, CAST(SUM(failure) AS BIGINT) AS failures FROM smart_daily GROUP BY vault_id) s
"""


def model_failure_share(readings: DataFrame) -> DataFrame:
    """Each model with failures and its percentage of all failures."""
    sums = (
        readings.where(F.col("failure") != 0)
        .groupBy("model")
        .agg(F.sum("failure").cast("bigint").alias("failures"))
        .where(F.col("failures") > 0)
    )
    total = sums.agg(F.sum("failures")).scalar()
    return sums.withColumn("share_pct", F.lit(100.0) * F.col("failures") / total)


def model_failure_share_job(spark: SparkSession, root: str) -> DataFrame:
    """``model_failure_share`` over the clean table of the data folder ``root``."""
    return model_failure_share(_clean(spark, root))


MODEL_FAILURE_SHARE_SQL = """
WITH s AS (SELECT model, CAST(SUM(failure) AS BIGINT) AS failures FROM smart_daily GROUP BY model)
SELECT model, failures, 100.0 * failures / (SELECT SUM(failures) FROM s WHERE failures > 0) AS share_pct
FROM s WHERE failures > 0
"""


# ---------------------------------------------------------------- power-on hours summaries


def drive_values(readings: DataFrame, pick: str = "latest", cohort: str = "row") -> DataFrame:
    """One (failure, s9_power_on_hours) per drive and cohort.

    ``cohort='row'`` splits rows by failure (0 and 1), so a drive can be in
    both cohorts; ``cohort='drive'`` puts each drive in cohort 1 when any of
    its rows failed. ``pick='latest'`` takes the latest-dated row (ties: the
    largest hours); ``pick='earliest'`` the earliest (ties: the smallest).
    """
    if pick == "latest":
        order = [("date", "desc"), ("s9_power_on_hours", "desc")]
    elif pick == "earliest":
        order = [("date", "asc"), ("s9_power_on_hours", "asc")]
    else:
        raise ValueError("pick must be 'latest' or 'earliest'")
    rows = readings.select("serial_number", "date", "failure", "s9_power_on_hours")
    if cohort == "row":
        rows = rows.where(F.col("failure").isin(0, 1))
        return pick_row(rows, ["failure", "serial_number"], order, ["s9_power_on_hours"]).select(
            "failure", "s9_power_on_hours"
        )
    if cohort == "drive":
        ever = F.max(F.when(F.col("failure") == 1, 1).otherwise(0))
        return pick_row(rows, ["serial_number"], order, ["s9_power_on_hours"], {"failure": ever}).select(
            "failure", "s9_power_on_hours"
        )
    raise ValueError("cohort must be 'row' or 'drive'")


def _summary(values: DataFrame, exact: bool, rule: str = "ceil") -> DataFrame:
    if exact:
        q = exact_quantiles(values, ["failure"], "s9_power_on_hours", QUARTILES, QUARTILE_NAMES, rule=rule)
    else:
        q = approx_quantiles(values, ["failure"], "s9_power_on_hours", QUARTILES, QUARTILE_NAMES)
    return q.select(
        F.col("failure").cast("int").alias("failure"),
        *[F.col(c).cast("double").alias(c) for c in SUMMARY_COLUMNS],
        F.col("n").cast("bigint").alias("count"),
    )


def power_on_hours_summary(
    readings: DataFrame, pick: str = "latest", cohort: str = "row", rule: str = "ceil", exact: bool = True
) -> DataFrame:
    """min, quartiles, max and drive count of power-on hours per failure cohort.

    Quartiles are observed values at rank max(1, ceil(p*n)) (``rule='floor'``:
    floor(p*n)); ``exact=False`` allows a rank error of n/10000 and needs one
    aggregation pass. An empty cohort gives no row.
    """
    return _summary(drive_values(readings, pick, cohort), exact, rule)


def power_on_hours_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary per failure cohort at each drive's latest reading (rows split by failure)."""
    return power_on_hours_summary(_clean(spark, root))


def power_on_hours_summary_earliest_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary per failure cohort at each drive's earliest reading (ties: smallest hours)."""
    return power_on_hours_summary(_clean(spark, root), pick="earliest")


def power_on_hours_summary_by_drive_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary with each drive in one cohort: failed if any of its rows failed."""
    return power_on_hours_summary(_clean(spark, root), cohort="drive")


def power_on_hours_floor_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary with quartiles at rank max(1, floor(p*n)) instead of the ceiling rule."""
    return power_on_hours_summary(_clean(spark, root), rule="floor")


def approx_power_on_hours_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary with sketch quartiles (rank error within n/10000), in one aggregation."""
    return power_on_hours_summary(_clean(spark, root), exact=False)


def summary_sql(values_sql: str, group: str, rank: str = "ceil") -> str:
    """DuckDB SQL of the five statistics and count over ``values_sql`` (columns ``group``, h)."""
    picks = ",\n       ".join(
        f'min(h) FILTER (WHERE pos = greatest(1, {rank}({p} * n))) AS "{name}"'
        for p, name in zip(QUARTILES, QUARTILE_NAMES, strict=True)
    )
    return f"""
WITH v AS ({values_sql}),
q AS (SELECT {group}, h, row_number() OVER (PARTITION BY {group} ORDER BY h) AS pos,
             count(*) OVER (PARTITION BY {group}) AS n FROM v)
SELECT {group}, min(h) AS "min",
       {picks},
       max(h) AS "max", CAST(count(*) AS BIGINT) AS "count"
FROM q GROUP BY {group}
"""


LATEST_PER_COHORT_SQL = """
SELECT failure, h FROM (
  SELECT failure, s9_power_on_hours AS h,
         row_number() OVER (PARTITION BY failure, serial_number
                            ORDER BY date DESC, s9_power_on_hours DESC) AS rn
  FROM smart_daily WHERE failure IN (0, 1)) r WHERE rn = 1
"""

EARLIEST_PER_COHORT_SQL = """
SELECT failure, h FROM (
  SELECT failure, s9_power_on_hours AS h,
         row_number() OVER (PARTITION BY failure, serial_number
                            ORDER BY date, s9_power_on_hours) AS rn
  FROM smart_daily WHERE failure IN (0, 1)) r WHERE rn = 1
"""

LATEST_PER_DRIVE_COHORT_SQL = """
SELECT max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY serial_number) AS failure, h FROM (
  SELECT serial_number, failure, s9_power_on_hours AS h,
         row_number() OVER (PARTITION BY serial_number ORDER BY date DESC, s9_power_on_hours DESC) AS rn
  FROM smart_daily) r QUALIFY rn = 1
"""

POWER_ON_HOURS_SUMMARY_SQL = summary_sql(LATEST_PER_COHORT_SQL, "failure")
POWER_ON_HOURS_SUMMARY_EARLIEST_SQL = summary_sql(EARLIEST_PER_COHORT_SQL, "failure")
POWER_ON_HOURS_FLOOR_RANK_SQL = summary_sql(LATEST_PER_COHORT_SQL, "failure", rank="floor")
POWER_ON_HOURS_SUMMARY_BY_DRIVE_SQL = summary_sql(
    """
SELECT failure, h FROM (
  SELECT serial_number, s9_power_on_hours AS h,
         max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY serial_number) AS failure,
         row_number() OVER (PARTITION BY serial_number ORDER BY date DESC, s9_power_on_hours DESC) AS rn
  FROM smart_daily) r WHERE rn = 1
""",
    "failure",
)


def hours_quantiles_by_model(readings: DataFrame, exact: bool = True) -> DataFrame:
    """Power-on-hours distribution per model at each drive's latest reading
    (ties: largest hours, then smallest model); the drive counts under that reading's model."""
    latest = pick_row(
        readings.select("serial_number", "date", "model", "s9_power_on_hours"),
        ["serial_number"],
        [("date", "desc"), ("s9_power_on_hours", "desc"), ("model", "asc")],
        ["model", "s9_power_on_hours"],
    )
    if exact:
        q = exact_quantiles(latest, ["model"], "s9_power_on_hours", QUARTILES, QUARTILE_NAMES)
    else:
        q = approx_quantiles(latest, ["model"], "s9_power_on_hours", QUARTILES, QUARTILE_NAMES)
    return q.select(
        "model",
        F.col("n").cast("bigint").alias("drives"),
        *[F.col(c).cast("double").alias(c) for c in SUMMARY_COLUMNS],
    )


def hours_quantiles_by_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact power-on-hours quartiles per model at each drive's latest reading."""
    return hours_quantiles_by_model(_clean(spark, root))


def approx_hours_quantiles_by_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch power-on-hours quartiles per model (rank error within n/10000)."""
    return hours_quantiles_by_model(_clean(spark, root), exact=False)


_HOURS_BY_MODEL = summary_sql(
    """
SELECT model, h FROM (
  SELECT model, s9_power_on_hours AS h,
         row_number() OVER (PARTITION BY serial_number ORDER BY date DESC, s9_power_on_hours DESC, model) AS rn
  FROM smart_daily) r WHERE rn = 1
""",
    "model",
)
HOURS_QUANTILES_BY_MODEL_SQL = f"""
SELECT model, "count" AS drives, "min", "25th_percentile", "50th_percentile", "75th_percentile", "max"
FROM ({_HOURS_BY_MODEL}) s
"""


# ---------------------------------------------------------------- raw deliveries in one job


def _cleaned_raw(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(read_table(spark, root, RAW_TABLE))


def raw_daily_vault_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw deliveries and list vault-days with 2 to 4 failures, as one plan:
    cleaning is a filter next to the scan, so only clean failure rows reach the shuffle."""
    return daily_vault_failures(_cleaned_raw(spark, root))


def raw_top_failing_models_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw table and rank models by failures in one plan."""
    return top_failing_models(_cleaned_raw(spark, root))


def raw_power_on_hours_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw table and summarise power-on hours per cohort in one plan."""
    return power_on_hours_summary(_cleaned_raw(spark, root))


def _over_clean_raw(sql: str, extra: str = "") -> str:
    """``sql`` written against ``smart_daily``, evaluated over the cleaned raw table instead."""
    body = sql.lstrip()
    if body.upper().startswith("WITH "):
        body = ", " + body[5:]
    elif not body.startswith(","):
        body = "\n" + body
    return f"WITH smart_daily AS ({clean_raw_sql(extra)}){body}"


RAW_DAILY_VAULT_FAILURES_SQL = _over_clean_raw(DAILY_VAULT_FAILURES_SQL)
RAW_TOP_FAILING_MODELS_SQL = _over_clean_raw(TOP_FAILING_MODELS_SQL)
RAW_POWER_ON_HOURS_SUMMARY_SQL = _over_clean_raw(POWER_ON_HOURS_SUMMARY_SQL)
RAW_MODEL_FAILURE_TOTALS_SQL = _over_clean_raw(
    "SELECT model, CAST(count(*) AS BIGINT) AS readings, CAST(sum(failure) AS BIGINT) AS failures "
    "FROM smart_daily GROUP BY model"
)
RAW_LATEST_READING_SQL = _over_clean_raw(
    """
SELECT serial_number, date, model, failure, vault_id, s9_power_on_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_number
             ORDER BY date DESC, s9_power_on_hours DESC, failure DESC, model, vault_id) AS rn
  FROM smart_daily) r WHERE rn = 1
"""
)
RAW_VAULT_FAILURE_ALERTS_SQL = _over_clean_raw(
    """
, f AS (SELECT date, vault_id, src_file, received_at, sum(failure) AS s FROM smart_daily GROUP BY ALL),
r AS (SELECT *, sum(s) OVER (PARTITION BY date, vault_id ORDER BY received_at, src_file
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(s) OVER (PARTITION BY date, vault_id) AS total FROM f)
SELECT date, vault_id, arg_min(src_file, (received_at, src_file)) FILTER (WHERE cum >= 2) AS alert_file,
       CAST(max(total) AS BIGINT) AS failures
FROM r GROUP BY date, vault_id HAVING max(total) >= 2
""",
    ", src_file, received_at",
)
