"""CSV and Parquet stores and result collections.

Raw deliveries are read with the fixed all-text 39-field schema, fields bound
by position, so dirty values (header lines, 'NaN', 'v12') survive the scan
and are checked by the cleaning rules rather than by the CSV parser.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivefleet.schemas import CLEAN_SCHEMA, RAW_TEXT_SCHEMA


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_TEXT_SCHEMA) -> DataFrame:
    """Raw CSV deliveries with one header line per file; empty fields read as null."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """CSV with a header line whose column types are inferred from the data (one extra pass
    over the files), keeping ``columns`` when given. For exploring a delivery, not for jobs."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return df.select(*columns) if columns else df


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """The clean store's CSV copy, read with the six-column typed schema."""
    return spark.read.schema(CLEAN_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> None:
    """Parquet dataset at ``path``; by default refuses to replace existing data."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Spark's CSV writer trims values by default; text must keep its bytes (models may end in a space).
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line; null becomes an empty field and text keeps its spaces. By
    default refuses to replace existing data."""
    df.write.mode(mode).options(**_KEEP_SPACES).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def write_collection(
    df: DataFrame,
    store: str,
    name: str,
    mode: str = "overwrite",
    fmt: str = "json",
    options: Mapping[str, str] | None = None,
) -> None:
    """Save ``df`` as result collection ``name`` of ``store``, one document per row.

    ``mode='overwrite'`` replaces the collection, ``'append'`` adds rows to it.
    By default a collection is a JSON Lines folder ``<store>/<name>``; any
    other DataSource (for example a document-store connector) can be passed
    with ``fmt`` and its ``options``, in which case ``store`` is ignored.
    """
    writer = df.write.mode(mode).format(fmt).options(**dict(options or {}))
    if fmt in ("json", "parquet", "csv", "orc"):
        writer.save(f"{store.rstrip('/')}/{name}")
    else:
        writer.save()


def export_result_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export a result as CSV with a header; array columns become JSON array text.

    The JSON text is quoted with inner quotes doubled, as spreadsheet tools expect.
    """
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode(mode).options(**_KEEP_SPACES).option("header", True).option(
        "escape", '"'
    ).csv(path)


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported result back; array fields of ``schema`` are parsed from JSON text."""
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    df = spark.read.schema(text_schema).option("header", True).option("escape", '"').csv(path)
    return df.select(
        *[
            F.from_json(F.col(f.name), f.dataType).alias(f.name)
            if isinstance(f.dataType, T.ArrayType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
