"""Readers and writers on small inputs built here, including awkward text."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from drivefleet.schemas import RAW_FIELDS
from drivefleet.sources.files import (
    export_result_csv,
    read_raw_csv,
    read_result_csv,
    write_collection,
    write_csv,
)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_raw_csv_keeps_header_lines_spaces_and_long_digits(spark):
    folder = scratch()
    # Made-up raw lines: a header line inside the data, a model with a trailing space,
    # a quoted model with a comma, a 12-digit counter and an empty field.
    values = {
        "date": ["2024-10-01", "date", "2024-10-02"],
        "serial_number": ["S-1", "serial_number", "S2"],
        "model": ["M A ", "model", '"M, B"'],
        "failure": ["0", "failure", ""],
        "vault_id": ["7", "vault_id", "v7"],
        "s241_total_lbas_written": ["123456789012.0", "s241_total_lbas_written", ""],
    }
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write(",".join(RAW_FIELDS) + "\n")
        for i in range(3):
            f.write(",".join(values.get(c, [""] * 3)[i] for c in RAW_FIELDS) + "\n")
    rows = read_raw_csv(spark, folder).collect()
    assert len(rows) == 3
    by_serial = {r.serial_number: r for r in rows}
    assert by_serial["S-1"].model == "M A "
    assert by_serial["S-1"].s241_total_lbas_written == "123456789012.0"
    assert by_serial["serial_number"].vault_id == "vault_id"
    assert by_serial["S2"].model == "M, B"
    assert by_serial["S2"].failure is None


def test_result_export_round_trips_lists_with_quotes_and_commas(spark):
    schema = T.StructType(
        [
            T.StructField("vault_id", T.IntegerType()),
            T.StructField("list_of_models", T.ArrayType(T.StringType())),
            T.StructField("failures", T.LongType()),
        ]
    )
    # Made-up model names with a comma, a quote and a trailing space.
    rows = [(1, ["A, B", 'C "x"', "D "], 3), (2, [], 0)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch(), "export")
    export_result_csv(df, path)
    back = read_result_csv(spark, path, schema)
    assert sorted((r.vault_id, list(r.list_of_models), r.failures) for r in back.collect()) == sorted(
        (v, list(m), f) for v, m, f in rows
    )


def test_clean_csv_copy_keeps_text_bytes(spark):
    df = spark.createDataFrame([("M A ", " lead")], "model string, serial_number string")
    path = os.path.join(scratch(), "copy")
    write_csv(df, path)
    back = spark.read.option("header", True).csv(path).collect()
    assert [(r.model, r.serial_number) for r in back] == [("M A ", " lead")]


def test_collection_overwrite_replaces_and_append_adds(spark):
    store = scratch()
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    write_collection(first, store, "query1")
    write_collection(second, store, "query1", mode="overwrite")
    assert sorted(r.x for r in spark.read.json(f"{store}/query1").collect()) == [2, 3]
    write_collection(first, store, "query1", mode="append")
    assert sorted(r.x for r in spark.read.json(f"{store}/query1").collect()) == [1, 2, 3]


def test_audit_reads_footers_and_survives_damaged_files(spark):
    from drivefleet.sources.audit import audit_parquet_files

    folder = scratch()
    df = spark.createDataFrame([(i, f"S{i}") for i in range(50)], "id int, serial_number string")
    df.repartition(2).write.parquet(os.path.join(folder, "data"))
    parts = sorted(f for f in os.listdir(os.path.join(folder, "data")) if f.endswith(".parquet"))
    with open(os.path.join(folder, "data", parts[0]), "rb") as f:
        blob = f.read()
    # A copy cut short on purpose, and a text file, both named like data files.
    with open(os.path.join(folder, "data", "cut.parquet"), "wb") as f:
        f.write(blob[: len(blob) // 2])
    with open(os.path.join(folder, "data", "notes.parquet"), "w") as f:
        f.write("not a parquet file\n")
    got = {r.file_name: r.readable for r in audit_parquet_files(spark, os.path.join(folder, "data")).collect()}
    assert got == {parts[0]: True, parts[1]: True, "cut.parquet": False, "notes.parquet": False}
