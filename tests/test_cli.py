"""The command line runs a named job on a data folder and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from drivefleet.__main__ import find_job
from tests.conftest import data_folder

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_find_job_covers_the_plan_modules():
    assert find_job("daily_vault_failures").__name__ == "daily_vault_failures_job"
    assert find_job("quality_report").__name__ == "quality_report_job"


def test_job_command_writes_the_result():
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "q1")
    env = {**os.environ, "PYTHONPATH": REPO}
    cmd = [sys.executable, "-m", "drivefleet", "--master", "local[2]", "job", "daily_vault_failures",
           "--root", data_folder("sf0.001"), "--out", out]
    subprocess.run(cmd, check=True, env=env, cwd=REPO, capture_output=True, timeout=300)
    table = pq.read_table(out)
    assert table.column_names == ["date", "vault_id", "failures"]
    assert table.num_rows > 0


def run_cli(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": REPO}
    cmd = [sys.executable, "-m", "drivefleet", "--master", "local[2]", *args]
    return subprocess.run(cmd, check=True, env=env, cwd=REPO, capture_output=True, text=True, timeout=600)


def test_ingest_then_queries_commands(spark):
    from drivefleet.schemas import RAW_FIELDS

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{data_folder('sf0.001')}/smart_raw.parquet").select(*RAW_FIELDS)
    raw.coalesce(2).write.option("header", True).option("ignoreTrailingWhiteSpace", False).option(
        "ignoreLeadingWhiteSpace", False
    ).csv(f"{base}/landing")
    out = run_cli("ingest", "--raw", f"{base}/landing", "--store", f"{base}/store")
    parquet_path, csv_path = out.stdout.split()[-2:]
    assert parquet_path.endswith("disk_data_filtered.parquet") and csv_path.endswith("disk_data_filtered.csv")
    run_cli("queries", "--parquet", parquet_path, "--csv", csv_path, "--store", f"{base}/results")
    log = pq.read_table(f"{base}/results/performance").to_pandas()
    assert sorted(zip(log["query_name"], log["file_format"], strict=True)) == sorted(
        (q, f) for q in ("Query1", "Query2", "Query3") for f in ("Parquet", "CSV")
    )
    for name in ("query1", "query2.1", "query2.2", "query3"):
        assert os.path.isdir(f"{base}/results/{name}")


def test_job_command_writes_lists_as_json_text_in_csv():
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "vaults")
    run_cli("job", "top_failing_vaults", "--root", data_folder("sf0.001"), "--out", out, "--format", "csv")
    lines = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert lines.startswith("vault_id,list_of_models,failures")
    assert '"[""' in lines


def test_every_plan_job_is_reachable_by_name():
    from drivefleet.__main__ import JOB_MODULES

    names = [n[: -len("_job")] for m in JOB_MODULES for n in dir(m) if n.endswith("_job") and not n.startswith("_")]
    assert len(names) > 60
    for name in names:
        assert find_job(name).__name__ == f"{name}_job"
