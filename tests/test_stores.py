"""Keyed store merged delivery by delivery, and compaction of the clean store, read back after each step."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from drivefleet.operators.cleaning import clean_readings
from drivefleet.plans import ingest, stores
from drivefleet.session import fresh_path
from drivefleet.sources.versions import committed_versions, newest_parts, version_path
from tests.conftest import assert_same_rows, data_folder, rows_of


def raw_table(spark, folder="odd"):
    return spark.read.parquet(f"{data_folder(folder)}/smart_raw.parquet")


def test_merged_store_matches_sql(spark):
    """Merged in several steps, the store holds what one pass over all deliveries gives."""
    assert_same_rows(stores.merged_drive_days_job(spark, data_folder("odd")), ingest.UPSERT_DRIVE_DAYS_SQL, data_folder("odd"))


def test_many_files_are_merged_in_few_steps(spark, monkeypatch):
    monkeypatch.setattr(stores, "MOST_MERGES", 3)
    store = f"{fresh_path(spark, 'drive-days')}/store"
    merged = stores.merged_drive_days(spark, raw_table(spark), store, files_per_merge=1).drop("received_at")
    assert len(committed_versions(spark, store)) == 3
    assert_same_rows(merged.select("serial_number", "date", "model", "failure", "vault_id", "s9_power_on_hours", "src_file"), ingest.UPSERT_DRIVE_DAYS_SQL, data_folder("odd"))


def test_merge_rewrites_only_its_days_and_twice_changes_nothing(spark):
    delivered = clean_readings(raw_table(spark), keep=("src_file", "received_at"))
    store = f"{fresh_path(spark, 'drive-days')}/store"
    assert stores.read_drive_days(spark, store).count() == 0
    early, late = delivered.where("date < '2024-10-20'"), delivered.where("date BETWEEN '2024-10-18' AND '2024-10-25'")
    stores.merge_deliveries(early, store)
    first = newest_parts(spark, store, "date")
    days = stores.merge_deliveries(late, store)
    second = newest_parts(spark, store, "date")
    assert (days[0], days[-1]) == ("2024-10-18", "2024-10-25") and {d for d in second if second[d] != first.get(d)} == set(days)
    merged = rows_of(stores.read_drive_days(spark, store).toPandas())
    assert merged == rows_of(ingest.upsert_drive_days(None, early.union(late)).select(*stores.DRIVE_DAY_COLUMNS).toPandas())
    stores.merge_deliveries(early, store)
    assert rows_of(stores.read_drive_days(spark, store).toPandas()) == merged
    # A merge that did not finish has no commit mark and is not read.
    os.makedirs(f"{store.removeprefix('file:')}/version=3/date=2024-10-01")
    assert rows_of(stores.read_drive_days(spark, store).toPandas()) == merged
    assert stores.merge_deliveries(early.limit(0), store) == []


@pytest.fixture()
def clean_store(spark):
    """A store whose files each hold several days, with copies of some rows."""
    store = f"{fresh_path(spark, 'compact')}/store"
    clean = clean_readings(raw_table(spark), keep=("src_file",))
    clean.unionByName(clean.where("date = '2024-10-05'")).repartition(12).write.parquet(version_path(store, 0))
    return store


def test_compaction_keeps_rows_and_gives_few_files(spark, clean_store):
    want = rows_of(spark.read.parquet(version_path(clean_store, 0)).toPandas())
    report = {}
    for number in (1, 2):
        old, new = stores.compact_store(spark, clean_store, rows_per_file=150)
        assert (old, new) == (version_path(clean_store, number - 1), version_path(clean_store, number))
        rows = spark.read.parquet(new)
        assert rows_of(rows.toPandas()) == want
        per_file = rows.groupBy(F.input_file_name()).agg(F.count_distinct("date").alias("days")).collect()
        assert {r.days for r in per_file} == {1} and len(per_file) == len(glob.glob(f"{new.removeprefix('file:')}/part-*"))
        report[number] = {r.date: (r.readings, r.files_before, r.files_after) for r in stores.compaction_report(spark, old, new).collect()}
    assert all(files == -(-n // 150) for n, _, files in report[1].values())
    assert {d: (n, files, files) for d, (n, _, files) in report[1].items()} == report[2]
    assert max(files for *_, files in report[1].values()) > 1


def test_failed_compaction_leaves_the_old_version(spark, clean_store, monkeypatch):
    calls = []

    def digests(readings):
        calls.append(1)
        return whole(readings if len(calls) == 1 else readings.where("date != '2024-10-05'"))

    whole = stores._day_digests
    monkeypatch.setattr(stores, "_day_digests", digests)
    with pytest.raises(RuntimeError):
        stores.compact_store(spark, clean_store)
    assert committed_versions(spark, clean_store) == [0]
