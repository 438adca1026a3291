"""Data-quality profiles of the raw feed (``smart_raw``-shaped rows).

Profiles that report one row are single aggregation passes: each count is a
``count_if`` over the same scan, combined map-side, so the whole profile
costs one read of the kept columns. Per-value listings (suspect serials,
invalid vault ids) group only the few rows that match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.functions.text import (
    DIGITS_PATTERN,
    PLAIN_DAY_PATTERN,
    fits_int_text,
    is_day_text,
    is_double_text,
    is_failure_text,
    is_header,
    is_int32_text,
    is_plain_day_text,
    parse_decimal_text,
)
from drivefleet.operators.cleaning import assess_readings, clean_readings
from drivefleet.plans.ingest import CLEAN_RAW_WHERE_SQL, clean_raw_sql, full_match_pattern
from drivefleet.schemas import ATTRIBUTE_FIELDS, KEPT_FIELDS
from drivefleet.session import fresh_path
from drivefleet.sources.tables import RAW_TABLE, read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_TABLE)


def _long_form(one_row: DataFrame, stage_cols: dict[str, list[tuple[str, str]]], value: str) -> DataFrame:
    """Unpivot a one-row profile into (stage, column_name, value) rows."""
    parts = []
    for stage, pairs in stage_cols.items():
        for column_name, source in pairs:
            parts.append(
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.lit(column_name).alias("column_name"),
                    F.col(source).alias(value),
                )
            )
    return one_row.select(F.inline(F.array(*parts)))


# ---------------------------------------------------------------- nulls, headers, size


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Nulls per kept column before cleaning (the text 'NaN' is not null) and after cleaning."""
    assessed = assess_readings(raw)
    clean = F.col("_reason").isNull()
    aggs = []
    for c in KEPT_FIELDS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"before_{c}"))
        aggs.append(F.count_if(clean & F.col(f"_{c}").isNull()).alias(f"after_{c}"))
    one = assessed.agg(*aggs)
    return _long_form(
        one,
        {"before": [(c, f"before_{c}") for c in KEPT_FIELDS], "after": [(c, f"after_{c}") for c in KEPT_FIELDS]},
        "null_count",
    )


def profile_nulls_job(spark: SparkSession, root: str) -> DataFrame:
    """``profile_nulls`` over the raw table of the data folder ``root``."""
    return profile_nulls(_raw(spark, root))


PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'before' AS stage, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM smart_raw"
        for c in KEPT_FIELDS
    ]
    + [
        f"SELECT 'after', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM ({clean_raw_sql()}) c"
        for c in KEPT_FIELDS
    ]
)


def profile_header_rows(raw: DataFrame) -> DataFrame:
    """Header lines inside the data and the number of files carrying them."""
    return raw.where(is_header("vault_id")).agg(
        F.count(F.lit(1)).alias("header_rows"), F.count_distinct("src_file").alias("files")
    )


def profile_header_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """``profile_header_rows`` over the raw table of the data folder ``root``."""
    return profile_header_rows(_raw(spark, root))


PROFILE_HEADER_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS header_rows, CAST(count(DISTINCT src_file) AS BIGINT) AS files
FROM smart_raw WHERE vault_id = 'vault_id'
"""


def profile_size(raw: DataFrame) -> DataFrame:
    """Rows and cells of the six kept columns before and after cleaning, in one pass."""
    assessed = assess_readings(raw)
    one = assessed.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(F.col("_reason").isNull()).alias("after"),
    )
    n = len(KEPT_FIELDS)
    rows = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(stage).alias("rows"),
            F.lit(n).alias("columns"),
            (F.col(stage) * n).alias("cells"),
        )
        for stage in ("before", "after")
    ]
    return one.select(F.inline(F.array(*rows)))


def profile_size_job(spark: SparkSession, root: str) -> DataFrame:
    """``profile_size`` over the raw table of the data folder ``root``."""
    return profile_size(_raw(spark, root))


PROFILE_SIZE_SQL = f"""
SELECT 'before' AS stage, CAST(count(*) AS BIGINT) AS rows, 6 AS columns, CAST(count(*) * 6 AS BIGINT) AS cells FROM smart_raw
UNION ALL
SELECT 'after', CAST(count(*) AS BIGINT), 6, CAST(count(*) * 6 AS BIGINT) FROM ({clean_raw_sql()}) c
"""


# ---------------------------------------------------------------- listings


def profile_low_hours(raw: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Clean readings under ``threshold`` power-on hours, and the drives carrying them."""
    low = clean_readings(raw).where(F.col("s9_power_on_hours") < threshold)
    return low.agg(F.count(F.lit(1)).alias("low_hours"), F.count_distinct("serial_number").alias("drives"))


def profile_low_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """``profile_low_hours`` over the raw table of the data folder ``root``."""
    return profile_low_hours(_raw(spark, root))


PROFILE_LOW_HOURS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS low_hours, CAST(count(DISTINCT serial_number) AS BIGINT) AS drives
FROM ({clean_raw_sql()}) c WHERE s9_power_on_hours < 1
"""


def profile_suspect_serials(raw: DataFrame) -> DataFrame:
    """Serial numbers containing a hyphen, with the raw rows carrying each."""
    return raw.where(F.col("serial_number").contains("-")).groupBy("serial_number").agg(F.count(F.lit(1)).alias("rows"))


def profile_suspect_serials_job(spark: SparkSession, root: str) -> DataFrame:
    """``profile_suspect_serials`` over the raw table of the data folder ``root``."""
    return profile_suspect_serials(_raw(spark, root))


PROFILE_SUSPECT_SERIALS_SQL = """
SELECT serial_number, CAST(count(*) AS BIGINT) AS rows FROM smart_raw
WHERE contains(serial_number, '-') GROUP BY serial_number
"""


def invalid_vault_ids(raw: DataFrame) -> DataFrame:
    """Vault id texts that are not integers (header text and nulls aside), with row counts."""
    v = F.col("vault_id")
    return (
        raw.where(v.isNotNull() & ~is_header(v) & ~is_int32_text(v))
        .groupBy("vault_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def invalid_vault_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """``invalid_vault_ids`` over the raw table of the data folder ``root``."""
    return invalid_vault_ids(_raw(spark, root))


INVALID_VAULT_IDS_SQL = f"""
SELECT vault_id, CAST(count(*) AS BIGINT) AS rows FROM smart_raw
WHERE vault_id IS NOT NULL AND vault_id <> 'vault_id'
  AND NOT (regexp_full_match(vault_id, '{full_match_pattern(DIGITS_PATTERN)}') AND TRY_CAST(vault_id AS INTEGER) IS NOT NULL)
GROUP BY vault_id
"""


def fractional_hours_readings(raw: DataFrame) -> DataFrame:
    """Clean readings whose hours are not whole, with the file that delivered them."""
    clean = clean_readings(raw, keep=("src_file",))
    h = F.col("s9_power_on_hours")
    return clean.where(h != F.floor(h)).select("serial_number", "date", "s9_power_on_hours", "src_file")


def fractional_hours_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """``fractional_hours_readings`` over the raw table of the data folder ``root``."""
    return fractional_hours_readings(_raw(spark, root))


FRACTIONAL_HOURS_READINGS_SQL = f"""
SELECT serial_number, date, s9_power_on_hours, src_file FROM ({clean_raw_sql(", src_file")}) c
WHERE s9_power_on_hours <> floor(s9_power_on_hours)
"""


# ---------------------------------------------------------------- one-pass report and type inference


def quality_report(raw: DataFrame) -> DataFrame:
    """Every fault count the cleaning step cares about, in one aggregation pass."""
    assessed = assess_readings(raw)
    header = is_header("vault_id")
    body = ~header
    clean = F.col("_reason").isNull()
    hours = F.col("_s9_power_on_hours")
    return assessed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(header).alias("header_rows"),
        F.count_if(F.col("s9_power_on_hours").isNull()).alias("null_hours"),
        F.count_if(F.col("s9_power_on_hours") == "NaN").alias("nan_hours"),
        F.count_if(body & ~is_int32_text("vault_id")).alias("bad_vault_ids"),
        F.count_if(body & ~is_failure_text("failure")).alias("bad_failures"),
        F.count_if(body & ~is_day_text("date")).alias("bad_dates"),
        F.count_if(body & F.coalesce(F.col("serial_number").contains("-"), F.lit(False))).alias("hyphen_serial_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & (hours == 0)).alias("zero_hour_rows"),
        F.count_if(clean & (hours != F.floor(hours))).alias("fractional_hour_rows"),
    )


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """``quality_report`` over the raw table of the data folder ``root``."""
    return quality_report(_raw(spark, root))


QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, vault_id IS NOT DISTINCT FROM 'vault_id' AS hdr FROM smart_raw),
c AS ({clean_raw_sql()})
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE hdr) AS BIGINT) AS header_rows,
  CAST(count(*) FILTER (WHERE s9_power_on_hours IS NULL) AS BIGINT) AS null_hours,
  CAST(count(*) FILTER (WHERE s9_power_on_hours = 'NaN') AS BIGINT) AS nan_hours,
  CAST(count(*) FILTER (WHERE NOT hdr AND NOT coalesce(regexp_full_match(vault_id, '[0-9]+')
                          AND TRY_CAST(vault_id AS INTEGER) IS NOT NULL, false)) AS BIGINT) AS bad_vault_ids,
  CAST(count(*) FILTER (WHERE NOT hdr AND NOT coalesce(failure IN ('0', '1'), false)) AS BIGINT) AS bad_failures,
  CAST(count(*) FILTER (WHERE NOT hdr AND NOT (coalesce(regexp_full_match(date,
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?'), false)
        AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL)) AS BIGINT) AS bad_dates,
  CAST(count(*) FILTER (WHERE NOT hdr AND coalesce(contains(serial_number, '-'), false)) AS BIGINT) AS hyphen_serial_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM c) AS clean_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE s9_power_on_hours = 0) AS zero_hour_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE s9_power_on_hours <> floor(s9_power_on_hours)) AS fractional_hour_rows
FROM r
"""

# Candidate types of type inference, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "date", "string")


def _fits(c: str, type_name: str):
    col = F.col(c)
    if type_name == "int":
        return fits_int_text(col, 32)
    if type_name == "bigint":
        return fits_int_text(col, 64)
    if type_name == "double":
        return is_double_text(col)
    if type_name == "date":
        return is_plain_day_text(col)
    raise ValueError(type_name)


def infer_column_types(raw: DataFrame) -> DataFrame:
    """The narrowest of int, bigint, double, date, string fitting every non-null value of each
    kept column, over all rows ('before') and over rows with no null kept field and no header
    text ('after'). One pass: a misfit count per (stage, column, type)."""
    kept = [F.col(c).cast("string").alias(c) for c in KEPT_FIELDS]
    rows = raw.select(*kept)
    after = ~is_header("vault_id")
    for c in KEPT_FIELDS:
        after = after & F.col(c).isNotNull()
    aggs = []
    for stage, cond in (("before", F.lit(True)), ("after", after)):
        for c in KEPT_FIELDS:
            aggs.append(F.count_if(cond & F.col(c).isNotNull()).alias(f"{stage}|{c}|n"))
            for t in INFERRED_TYPES[:-1]:
                aggs.append(F.count_if(cond & F.col(c).isNotNull() & ~_fits(c, t)).alias(f"{stage}|{c}|{t}"))
    one = rows.agg(*aggs)
    parts = []
    for stage in ("before", "after"):
        for c in KEPT_FIELDS:
            chosen = F.lit("string")
            for t in reversed(INFERRED_TYPES[:-1]):
                chosen = F.when(F.col(f"`{stage}|{c}|{t}`") == 0, F.lit(t)).otherwise(chosen)
            chosen = F.when(F.col(f"`{stage}|{c}|n`") == 0, F.lit("string")).otherwise(chosen)
            parts.append(
                F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"), chosen.alias("inferred_type"))
            )
    return one.select(F.inline(F.array(*parts)))


def infer_column_types_job(spark: SparkSession, root: str) -> DataFrame:
    """``infer_column_types`` over the raw table of the data folder ``root``."""
    return infer_column_types(_raw(spark, root))


def _infer_sql() -> str:
    fits = {
        "int": "regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL",
        "bigint": "regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL",
        "double": "regexp_full_match({c}, '([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)')",
        "date": "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL",
    }
    after = "vault_id IS DISTINCT FROM 'vault_id' AND " + " AND ".join(f"{c} IS NOT NULL" for c in KEPT_FIELDS)
    selects = []
    for stage, where in (("before", "TRUE"), ("after", after)):
        for c in KEPT_FIELDS:
            cases = " ".join(
                f"WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({fits[t].format(c=c)})) = 0 THEN '{t}'"
                for t in INFERRED_TYPES[:-1]
            )
            selects.append(
                f"SELECT '{stage}' AS stage, '{c}' AS column_name, "
                f"CASE WHEN count({c}) = 0 THEN 'string' {cases} ELSE 'string' END AS inferred_type "
                f"FROM smart_raw WHERE {where}"
            )
    return "\nUNION ALL\n".join(selects)


INFER_COLUMN_TYPES_SQL = _infer_sql()


# ---------------------------------------------------------------- attributes


def attribute_null_rates_by_model(raw: DataFrame) -> DataFrame:
    """Share of null values of each of the 34 attributes per model (header rows and rows
    without a model excluded), computed as one aggregation then unpivoted."""
    rows = raw.where(~is_header("vault_id") & F.col("model").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(a).isNull()).alias(a) for a in ATTRIBUTE_FIELDS]
    wide = rows.groupBy("model").agg(*aggs)
    long = wide.unpivot(["model", "rows"], ATTRIBUTE_FIELDS, "attribute", "null_rows")
    return long.select(
        "model", "attribute", "rows", F.col("null_rows").cast("bigint").alias("null_rows"),
        (F.col("null_rows") / F.col("rows")).alias("null_share"),
    )


def attribute_null_rates_by_model_job(spark: SparkSession, root: str) -> DataFrame:
    """``attribute_null_rates_by_model`` over the raw table of the data folder ``root``."""
    return attribute_null_rates_by_model(_raw(spark, root))


ATTRIBUTE_NULL_RATES_BY_MODEL_SQL = "\nUNION ALL\n".join(
    f"""SELECT model, '{a}' AS attribute, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {a} IS NULL) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE {a} IS NULL) / count(*) AS null_share
FROM smart_raw WHERE vault_id IS DISTINCT FROM 'vault_id' AND model IS NOT NULL GROUP BY model"""
    for a in ATTRIBUTE_FIELDS
)

# Attributes that track a drive's error counters and temperature.
KEY_ATTRIBUTES = [
    "s5_reallocated_sector_count",
    "s187_reported_uncorrectable_errors",
    "s194_temperature_celsius",
    "s197_current_pending_sector",
    "s198_offline_uncorrectable",
]


def temperature_by_vault(raw: DataFrame) -> DataFrame:
    """Readings, mean and peak temperature per vault over clean rows with a finite temperature."""
    clean = clean_readings(raw, keep=("s194_temperature_celsius",))
    temp = parse_decimal_text("s194_temperature_celsius")
    return (
        clean.select("vault_id", temp.alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("vault_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("t").alias("avg_temp"), F.max("t").alias("max_temp"))
    )


def temperature_by_vault_job(spark: SparkSession, root: str) -> DataFrame:
    """``temperature_by_vault`` over the raw table of the data folder ``root``."""
    return temperature_by_vault(_raw(spark, root))


_FINITE_SQL = "regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({c} AS DOUBLE))"

TEMPERATURE_BY_VAULT_SQL = f"""
SELECT vault_id, CAST(count(*) AS BIGINT) AS readings, avg(t) AS avg_temp, max(t) AS max_temp FROM (
  SELECT vault_id, TRY_CAST(s194_temperature_celsius AS DOUBLE) AS t
  FROM ({clean_raw_sql(", s194_temperature_celsius")}) c
  WHERE {_FINITE_SQL.format(c="s194_temperature_celsius")}) x
GROUP BY vault_id
"""


def last_known_attributes(raw: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Per drive: last clean day and, for each attribute, the value of the latest-dated clean
    row where it parses as a finite number (ties: the largest value); one aggregation."""
    attributes = attributes or KEY_ATTRIBUTES
    clean = clean_readings(raw, keep=tuple(attributes))
    parsed = clean.select("serial_number", "date", *[parse_decimal_text(a).alias(a) for a in attributes])
    aggs = [F.max("date").alias("last_date")] + [
        F.max(F.when(F.col(a).isNotNull(), F.struct(F.col("date").alias("d"), F.col(a).alias("v"))))["v"].alias(a)
        for a in attributes
    ]
    return parsed.groupBy("serial_number").agg(*aggs)


def last_known_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    """``last_known_attributes`` over the raw table of the data folder ``root``."""
    return last_known_attributes(_raw(spark, root))


def _last_known_sql() -> str:
    cols = ", ".join(
        f"arg_max(TRY_CAST({a} AS DOUBLE), (date, TRY_CAST({a} AS DOUBLE))) FILTER (WHERE {_FINITE_SQL.format(c=a)}) AS {a}"
        for a in KEY_ATTRIBUTES
    )
    extra = ", " + ", ".join(KEY_ATTRIBUTES)
    return f"SELECT serial_number, max(date) AS last_date, {cols} FROM ({clean_raw_sql(extra)}) c GROUP BY serial_number"


LAST_KNOWN_ATTRIBUTES_SQL = _last_known_sql()


# ---------------------------------------------------------------- sketches


def approx_drive_count_by_model(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct drives per model from mergeable HLL sketches (about 1% error;
    small counts come out exact), with the exact row count."""
    rows = raw.where(~is_header("vault_id") & F.col("serial_number").isNotNull() & F.col("model").isNotNull())
    return rows.groupBy("model").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("serial_number", lg_k)).alias("drives_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_drive_count_by_model_job(spark: SparkSession, root: str) -> DataFrame:
    """``approx_drive_count_by_model`` over the raw table of the data folder ``root``."""
    return approx_drive_count_by_model(_raw(spark, root))


def approx_daily_active_drives(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct drives reporting per clean day, with the exact clean row count."""
    return (
        clean_readings(raw)
        .groupBy("date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("serial_number", lg_k)).alias("drives_estimate"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def approx_daily_active_drives_job(spark: SparkSession, root: str) -> DataFrame:
    """``approx_daily_active_drives`` over the raw table of the data folder ``root``."""
    return approx_daily_active_drives(_raw(spark, root))


# Exact statements the estimates are checked against (within 5%, equal under 20).
APPROX_DRIVE_COUNT_BY_MODEL_EXACT_SQL = """
SELECT model, CAST(count(DISTINCT serial_number) AS BIGINT) AS drives_estimate, CAST(count(*) AS BIGINT) AS readings
FROM smart_raw WHERE vault_id IS DISTINCT FROM 'vault_id' AND serial_number IS NOT NULL AND model IS NOT NULL
GROUP BY model
"""

APPROX_DAILY_ACTIVE_DRIVES_EXACT_SQL = f"""
SELECT date, CAST(count(DISTINCT serial_number) AS BIGINT) AS drives_estimate, CAST(count(*) AS BIGINT) AS readings
FROM ({clean_raw_sql()}) c GROUP BY date
"""


# ---------------------------------------------------------------- deliveries


def late_readings_by_file(raw: DataFrame) -> DataFrame:
    """Per delivered file: all its rows, the rows whose reading day is before the file's day
    ('smart_yyyyMMdd' in its name), and the largest lag in days among those. Header rows have
    no reading day, whatever their date field holds."""
    file_day = F.try_to_date(F.regexp_extract("src_file", r"smart_([0-9]{8})", 1), "yyyyMMdd")
    head = F.substring("date", 1, 10)
    reading_day = F.when(~is_header("vault_id") & head.rlike(PLAIN_DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))
    rows = raw.select("src_file", file_day.alias("file_day"), reading_day.alias("reading_day"))
    late = F.col("reading_day") < F.col("file_day")
    return rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("file_day", "reading_day"))).cast("int").alias("max_lag_days"),
    )


def late_readings_by_file_job(spark: SparkSession, root: str) -> DataFrame:
    """``late_readings_by_file`` over the raw table of the data folder ``root``."""
    return late_readings_by_file(_raw(spark, root))


LATE_READINGS_BY_FILE_SQL = """
WITH r AS (
  SELECT src_file,
         try_strptime(regexp_extract(src_file, 'smart_([0-9]{8})', 1), '%Y%m%d')::DATE AS file_day,
         CASE WHEN vault_id IS DISTINCT FROM 'vault_id' AND regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS reading_day
  FROM smart_raw)
SELECT src_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE reading_day < file_day) AS BIGINT) AS late_rows,
       CAST(max(file_day - reading_day) FILTER (WHERE reading_day < file_day) AS INTEGER) AS max_lag_days
FROM r GROUP BY src_file
"""


def repeated_readings(raw: DataFrame) -> DataFrame:
    """Raw readings (serial, date text, hours text; null equals null) delivered two or more
    times, with the number of copies and of distinct files carrying them.

    Two aggregations: copies per (reading, file), combined map-side so repeats
    inside a file collapse before the shuffle, then per reading. This avoids
    the row duplication of a distinct-count rewrite.
    """
    keys = ["serial_number", "date", "s9_power_on_hours"]
    per_file = raw.where(~is_header("vault_id")).groupBy(*keys, "src_file").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy(*keys)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


def repeated_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """``repeated_readings`` over the raw table of the data folder ``root``."""
    return repeated_readings(_raw(spark, root))


REPEATED_READINGS_SQL = """
SELECT serial_number, date, s9_power_on_hours, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT src_file) AS BIGINT) AS files
FROM smart_raw WHERE vault_id IS DISTINCT FROM 'vault_id'
GROUP BY serial_number, date, s9_power_on_hours HAVING count(*) >= 2
"""


FILE_QUALITY_COUNTS_SQL = f"""
SELECT src_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE vault_id IS NOT DISTINCT FROM 'vault_id') AS BIGINT) AS header_rows,
       CAST(count(*) FILTER (WHERE NOT ({CLEAN_RAW_WHERE_SQL})) AS BIGINT) AS rejected_rows,
       CAST(count(*) FILTER (WHERE {CLEAN_RAW_WHERE_SQL}) AS BIGINT) AS clean_rows
FROM smart_raw GROUP BY src_file
"""


def _change(attribute: str) -> Column:
    """The latest counted value minus the earliest one; null when all lie on one day."""
    value = F.col(attribute)
    latest = F.max(F.when(value.isNotNull(), F.struct(F.col("date").alias("d"), value.alias("v"))))
    earliest = F.min(F.when(value.isNotNull(), F.struct(F.col("date").alias("d"), (-value).alias("v"))))
    return F.when(latest["d"] > earliest["d"], latest["v"] + earliest["v"])


def _drift(readings: DataFrame, failures: DataFrame, days: int, attributes: list[str]) -> DataFrame:
    """Readings and attribute changes in the ``days`` days up to each failure of ``failures`` (serial_number, failure_date, ...).

    Failures are a small table. Expanded to the ``days`` + 1 days of each span, they join the readings on (drive, day), so
    each reading meets only the failures whose span holds it.
    """
    span = F.sequence(F.date_sub("failure_date", days), F.col("failure_date"))
    spans = failures.select("*", F.explode(span).alias("date"))
    return readings.select("serial_number", "date", *attributes).join(spans, ["serial_number", "date"]).groupBy(*failures.columns).agg(
        F.count(F.lit(1)).alias("readings"), *(_change(a).alias(f"{a}_change") for a in attributes)
    )


def attribute_drift_before_failure(raw: DataFrame, days: int = 30, attributes: list[str] | None = None) -> DataFrame:
    """For every failure drive-day of the clean feed: each key attribute's change over the
    ``days`` days up to and including the failure day, as the value at the latest reading in
    that span minus the value at the earliest (ties on date take the largest value; only values
    that parse as finite numbers count; null unless they lie on two different days).
    """
    attributes = attributes or KEY_ATTRIBUTES
    clean = clean_readings(raw, keep=tuple(attributes))
    failures = (
        clean.where(F.col("failure") == 1).select("serial_number", F.col("date").alias("failure_date")).distinct()
    )
    readings = clean.select("serial_number", "date", *[parse_decimal_text(a).alias(a) for a in attributes])
    return _drift(readings, failures, days, attributes)


def attribute_drift_before_failure_job(spark: SparkSession, root: str) -> DataFrame:
    """``attribute_drift_before_failure`` over the raw table of the data folder ``root``."""
    return attribute_drift_before_failure(_raw(spark, root))


def _drift_sql() -> str:
    extra = ", " + ", ".join(KEY_ATTRIBUTES)
    vals = ", ".join(
        f"CASE WHEN {_FINITE_SQL.format(c=a)} THEN TRY_CAST({a} AS DOUBLE) END AS {a}" for a in KEY_ATTRIBUTES
    )
    changes = ", ".join(
        f"CASE WHEN count(DISTINCT date) FILTER (WHERE {a} IS NOT NULL) > 1 THEN arg_max({a}, (date, {a})) FILTER (WHERE {a} IS NOT NULL)"
        f" - arg_min({a}, (date, -{a})) FILTER (WHERE {a} IS NOT NULL) END AS {a}_change"
        for a in KEY_ATTRIBUTES
    )
    return f"""
WITH c AS ({clean_raw_sql(extra)}),
f AS (SELECT DISTINCT serial_number, date AS failure_date FROM c WHERE failure = 1),
r AS (SELECT serial_number, date, {vals} FROM c WHERE serial_number IN (SELECT serial_number FROM f))
SELECT r.serial_number, f.failure_date, CAST(count(*) AS BIGINT) AS readings, {changes}
FROM r JOIN f ON r.serial_number = f.serial_number
WHERE r.date <= f.failure_date AND r.date >= f.failure_date - INTERVAL 30 DAY
GROUP BY r.serial_number, f.failure_date
"""


ATTRIBUTE_DRIFT_BEFORE_FAILURE_SQL = _drift_sql()


def attribute_drift_vs_healthy(raw: DataFrame, days: int = 30, attributes: list[str] | None = None) -> DataFrame:
    """Each failure drive-day's attribute changes over the ``days`` days up to the failure,
    next to the mean change of never-failed drives of the same model over their own last
    ``days`` days, to tell failure precursors from normal wear. One row per (failure
    drive-day, attribute): model (the failure row's, smallest when several), change,
    healthy_mean and healthy_drives (drives with a counted change; 0 and null when none).

    The raw feed is read and cleaned once, into one stored row per drive and day with the largest value of each attribute,
    which both sides use. The per-model baseline is a small aggregate joined to the failures by (model, attribute).
    """
    attributes = attributes or KEY_ATTRIBUTES
    clean = clean_readings(raw, keep=tuple(attributes))
    path = fresh_path(raw.sparkSession, "attribute-days")
    clean.groupBy("serial_number", "date").agg(
        F.min("model").alias("model"),
        F.min(F.when(F.col("failure") == 1, F.col("model"))).alias("failed_model"),
        *(F.max(parse_decimal_text(a)).alias(a) for a in attributes),
    ).write.parquet(path)
    readings = raw.sparkSession.read.parquet(path)
    drive = Window.partitionBy("serial_number")
    ended = readings.withColumns({"end": F.max("date").over(drive), "failed": F.max("failed_model").over(drive)})
    healthy = ended.where(F.col("failed").isNull() & (F.col("date") >= F.date_sub("end", days)))
    changes = healthy.groupBy("serial_number").agg(F.max_by("model", "date").alias("model"), *(_change(a).alias(a) for a in attributes))
    baseline = (
        changes.unpivot(["serial_number", "model"], attributes, "attribute", "change")
        .groupBy("model", "attribute")
        .agg(F.avg("change").alias("healthy_mean"), F.count("change").alias("healthy_drives"))
    )
    failures = readings.where(F.col("failed_model").isNotNull()).select(
        "serial_number", F.col("date").alias("failure_date"), F.col("failed_model").alias("model")
    )
    long = _drift(readings, failures, days, attributes).unpivot(
        ["serial_number", "failure_date", "model"],
        [f"{a}_change" for a in attributes],
        "attribute",
        "change",
    )
    long = long.withColumn("attribute", F.regexp_replace("attribute", "_change$", ""))
    return long.join(baseline, ["model", "attribute"], "left").select(
        "serial_number",
        "failure_date",
        "model",
        "attribute",
        "change",
        "healthy_mean",
        F.coalesce(F.col("healthy_drives"), F.lit(0)).cast("bigint").alias("healthy_drives"),
    )


def attribute_drift_vs_healthy_job(spark: SparkSession, root: str) -> DataFrame:
    """``attribute_drift_vs_healthy`` over the raw table of the data folder ``root``."""
    return attribute_drift_vs_healthy(_raw(spark, root))


def _drift_vs_healthy_sql() -> str:
    extra = ", " + ", ".join(KEY_ATTRIBUTES)
    vals = ", ".join(
        f"CASE WHEN {_FINITE_SQL.format(c=a)} THEN TRY_CAST({a} AS DOUBLE) END AS {a}" for a in KEY_ATTRIBUTES
    )
    changes = ", ".join(
        f"CASE WHEN count(DISTINCT date) FILTER (WHERE {a} IS NOT NULL) > 1 THEN arg_max({a}, (date, {a})) FILTER (WHERE {a} IS NOT NULL)"
        f" - arg_min({a}, (date, -{a})) FILTER (WHERE {a} IS NOT NULL) END AS {a}"
        for a in KEY_ATTRIBUTES
    )
    healthy_long = "\n    UNION ALL ".join(f"SELECT model, '{a}' AS attribute, {a} AS change FROM ch" for a in KEY_ATTRIBUTES)
    failure_long = "\n    UNION ALL ".join(
        f"SELECT serial_number, failure_date, '{a}' AS attribute, {a}_change AS change FROM d" for a in KEY_ATTRIBUTES
    )
    return f"""
WITH c AS ({clean_raw_sql(extra)}),
p AS (SELECT serial_number, date, model, failure, {vals} FROM c),
failed AS (SELECT DISTINCT serial_number FROM p WHERE failure = 1),
h AS (SELECT * FROM p WHERE serial_number NOT IN (SELECT serial_number FROM failed)),
e AS (SELECT serial_number, date AS end_date, model FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY date DESC, model) AS rn FROM h) x WHERE rn = 1),
ch AS (SELECT h.serial_number, e.model, {changes}
       FROM h JOIN e USING (serial_number) WHERE h.date >= e.end_date - INTERVAL {30} DAY
       GROUP BY h.serial_number, e.model),
b AS (SELECT model, attribute, avg(change) AS healthy_mean, count(change) AS healthy_drives FROM (
    {healthy_long}) x GROUP BY 1, 2),
d AS ({ATTRIBUTE_DRIFT_BEFORE_FAILURE_SQL}),
fm AS (SELECT serial_number, date AS failure_date, min(model) AS model FROM p WHERE failure = 1 GROUP BY 1, 2),
u AS ({failure_long})
SELECT u.serial_number, u.failure_date, fm.model, u.attribute, u.change, b.healthy_mean,
       CAST(coalesce(b.healthy_drives, 0) AS BIGINT) AS healthy_drives
FROM u JOIN fm USING (serial_number, failure_date) LEFT JOIN b ON b.model = fm.model AND b.attribute = u.attribute
"""


ATTRIBUTE_DRIFT_VS_HEALTHY_SQL = _drift_vs_healthy_sql()
