"""Ingest writes: both store formats, the quarantine beside the store, and the keyed upsert."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from drivefleet.plans import ingest
from drivefleet.session import fresh_path
from drivefleet.sources.files import read_clean_csv
from tests.conftest import data_folder, rows_of


def raw_table(spark):
    return spark.read.parquet(f"{data_folder('odd')}/smart_raw.parquet")


def test_store_clean_writes_parquet_and_csv_with_the_same_rows(spark):
    clean = ingest.ingest_raw_to_clean(raw_table(spark))
    parquet_path, csv_path = ingest.store_clean(clean, fresh_path(spark, "store"))
    assert parquet_path.endswith("disk_data_filtered.parquet") and csv_path.endswith("disk_data_filtered.csv")
    want = rows_of(clean.toPandas())
    assert rows_of(spark.read.parquet(parquet_path).toPandas()) == want
    assert rows_of(read_clean_csv(spark, csv_path).toPandas()) == want
    with open(next(iter(glob.glob(csv_path + "/part-*.csv")))) as f:
        assert f.readline().strip() == "date,serial_number,model,failure,vault_id,s9_power_on_hours"


def test_quarantine_is_written_beside_the_clean_store(spark):
    raw = raw_table(spark)
    base = fresh_path(spark, "quarantine")
    ingest.store_with_quarantine(raw, f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean")
    rejected = spark.read.parquet(f"{base}/quarantine")
    assert clean.count() + rejected.count() == raw.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= set(
        ["header", "bad_date", "missing_serial", "missing_model", "bad_failure", "bad_vault_id", "bad_hours"]
    )


def test_upsert_file_by_file_equals_all_at_once_and_remerge_is_a_no_op(spark):
    delivered = ingest.clean_readings(raw_table(spark), keep=("src_file", "received_at"))
    files = [r.src_file for r in delivered.select("src_file").distinct().orderBy("src_file").collect()]
    all_at_once = ingest.upsert_drive_days(None, delivered)
    store = None
    base = fresh_path(spark, "upsert")
    # merge in reverse name order, writing the store after every few files to cut lineage
    for i, name in enumerate(reversed(files)):
        store = ingest.upsert_drive_days(store, delivered.where(F.col("src_file") == name))
        if i % 20 == 19:
            store.write.parquet(f"{base}/v{i}")
            store = spark.read.parquet(f"{base}/v{i}")
    assert rows_of(store.toPandas()) == rows_of(all_at_once.toPandas())
    again = ingest.upsert_drive_days(all_at_once, delivered.where(F.col("src_file") == files[0]))
    assert rows_of(again.toPandas()) == rows_of(all_at_once.toPandas())
