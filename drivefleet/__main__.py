"""Command line: run the telemetry jobs on a cluster or locally.

    python -m drivefleet queries --parquet P --csv C --store S
        run the three reliability queries on both store formats, save the result
        collections under S and append the timings to S/performance
    python -m drivefleet ingest --raw R --store S [--by-day]
        clean raw CSV deliveries under R and store them as Parquet (by day with --by-day)
        and CSV under S
    python -m drivefleet job NAME --root ROOT --out OUT [--format parquet|csv|json]
        run one named job on the tables of ROOT (e.g. daily_vault_failures,
        quality_report, vault_failure_bursts) and write its result to OUT; CSV has a
        header line and list columns as JSON text
    python -m drivefleet stream NAME --landing L --out O --checkpoint C
        take in newly landed files with one stream job: ingest_landing_stream,
        stream_daily_vault_failures, stream_model_failure_totals,
        stream_latest_reading_upsert, stream_upsert_drive_days,
        stream_daily_failures_with_lateness, stream_silent_drive_alarms,
        stream_file_quality_counts (counts in
        O/counts, rejected rows in O/quarantine), stream_vault_failure_alerts (current
        sums in O/state, alerts in O/alerts) or stream_runtime_matrix (L is the run-log
        folder)
"""

from __future__ import annotations

import argparse
import sys

from drivefleet.plans import fleet, ingest, lifecycle, lifetimes, operations, quality, reliability, reports, risk, runner, signals, stores
from drivefleet.session import build_session
from drivefleet.sources.files import export_result_csv
from drivefleet.streaming import jobs as streams

JOB_MODULES = (reliability, fleet, lifecycle, quality, ingest, reports, runner, risk, signals, lifetimes, stores, operations)
STREAMS = (
    "ingest_landing_stream",
    "stream_daily_vault_failures",
    "stream_model_failure_totals",
    "stream_latest_reading_upsert",
    "stream_upsert_drive_days",
    "stream_daily_failures_with_lateness",
    "stream_file_quality_counts",
    "stream_vault_failure_alerts",
    "stream_silent_drive_alarms",
    "stream_runtime_matrix",
)


def find_job(name: str):
    """The ``<name>_job(spark, root)`` function of the plan modules."""
    for module in JOB_MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="drivefleet", description="Drive telemetry jobs on Spark.")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument("--input-bytes", type=int, default=None, help="size of the input, to size partitions")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("queries", help="reliability queries on both store formats")
    q.add_argument("--parquet", required=True)
    q.add_argument("--csv", required=True)
    q.add_argument("--store", required=True)

    i = sub.add_parser("ingest", help="clean raw CSV deliveries into the store")
    i.add_argument("--raw", required=True)
    i.add_argument("--store", required=True)
    i.add_argument("--by-day", action="store_true", help="lay the Parquet store out by day")

    j = sub.add_parser("job", help="run one named job and write its result")
    j.add_argument("name")
    j.add_argument("--root", required=True)
    j.add_argument("--out", required=True)
    j.add_argument("--format", default="parquet")

    s = sub.add_parser("stream", help="take in newly landed files with a stream job")
    s.add_argument("name", choices=STREAMS)
    s.add_argument("--landing", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master, input_bytes=args.input_bytes)
    if args.command == "queries":
        runner.run_reliability_queries(spark, args.parquet, args.csv, args.store).show(truncate=False)
    elif args.command == "ingest":
        partition_by = ["date"] if args.by_day else None
        for path in ingest.ingest_raw_files(spark, args.raw, args.store, partition_by):
            print(path)
    elif args.command == "job":
        result = find_job(args.name)(spark, args.root)
        if args.format == "csv":
            export_result_csv(result, args.out)
        else:
            result.write.format(args.format).save(args.out)
    else:
        run_stream(spark, args.name, args.landing, args.out, args.checkpoint)
    return 0


def run_stream(spark, name: str, landing: str, out: str, checkpoint: str) -> None:
    """Run one stream job; jobs with two outputs write them in sub-folders of ``out``."""
    out = out.rstrip("/")
    if name == "stream_file_quality_counts":
        streams.stream_file_quality_counts(spark, landing, f"{out}/counts", f"{out}/quarantine", checkpoint)
    elif name == "stream_vault_failure_alerts":
        streams.stream_vault_failure_alerts(spark, landing, f"{out}/state", f"{out}/alerts", checkpoint)
    else:
        getattr(streams, name)(spark, landing, out, checkpoint)


if __name__ == "__main__":
    sys.exit(main())
