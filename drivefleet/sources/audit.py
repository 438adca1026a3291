"""Audit of a storage folder: can each file's Parquet footer be read?

Files are listed by Spark's ``binaryFile`` source with only path and length
selected, so file contents are never loaded; each task then opens its share
of the files and reads just the footer with PyArrow. A damaged file yields
``readable = false`` instead of failing the job. Names starting with '_' or
'.' are skipped, as Spark's readers do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = "path string, file_name string, readable boolean"


def _footer_readable(path: str) -> bool:
    """True when the file's Parquet footer parses. A file system that cannot be reached at
    all raises, so a missing client is never mistaken for damaged files."""
    import pyarrow as pa
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    try:
        # Hadoop's name for S3 is not one that PyArrow knows.
        fs, inner = pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
        with fs.open_input_file(inner) as handle:
            pq.read_metadata(handle)
        return True
    except (OSError, pa.ArrowException):
        return False


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        paths = pdf["path"].tolist()
        yield pd.DataFrame(
            {
                "path": paths,
                "file_name": [p.rstrip("/").rsplit("/", 1)[-1] for p in paths],
                "readable": [_footer_readable(p) for p in paths],
            }
        )


def audit_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under ``folder``: path, file_name and whether its footer reads."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
        .where(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^[_.]"))
    )
    return files.mapInPandas(_audit_batches, AUDIT_SCHEMA)
