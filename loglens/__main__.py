"""Command line: run a loglens job with spark-submit or python.

Examples::

    python -m loglens failed-report hdfs:///logs/2017-05-02 hdfs:///reports/2017-05-02
    spark-submit --py-files loglens.zip loglens/__main__.py failed-report <input> <out>
    python -m loglens report failed_requests /data/tables --out /data/out/failed
    python -m loglens configured-reports /data/tables /data/out/reports
    python -m loglens ingest /data/tables /data/warehouse/requests /data/warehouse/quarantine
    python -m loglens topic-word-count broker1:9092 device-notes /data/out/words
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("loglens")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    from loglens.session import apply_cluster_defaults, ensure_checkpoint_dir

    apply_cluster_defaults(spark)
    ensure_checkpoint_dir(spark)
    return spark


def _table_jobs() -> dict:
    from loglens.plans import access_jobs, ip_jobs, message_jobs, report_jobs, summary_jobs, terms_jobs
    from loglens.streaming import jobs as stream_jobs
    from loglens.streaming import positions

    jobs = {}
    for module in (access_jobs, terms_jobs, message_jobs, ip_jobs, report_jobs, summary_jobs, stream_jobs, positions):
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if code is None or name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            if list(code.co_varnames[:2]) == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("failed-report", help="failed requests per URL from a log folder to <out>/failedRequest")
    p.add_argument("input")
    p.add_argument("out")
    p.add_argument("--format", default="text", help="input format: text (raw log files) or parquet line tables")

    p = sub.add_parser("report", help="run a table job over a folder of input tables and save or show it")
    p.add_argument("job")
    p.add_argument("tables")
    p.add_argument("--out", help="write the result as Parquet here; otherwise show 20 rows")

    p = sub.add_parser("configured-reports", help="run the report_jobs entries of a table folder")
    p.add_argument("tables")
    p.add_argument("out")

    p = sub.add_parser("ingest", help="write the day-partitioned request table and the quarantine")
    p.add_argument("tables")
    p.add_argument("table_out")
    p.add_argument("quarantine_out")

    p = sub.add_parser("topic-word-count", help="running word counts of a Kafka topic, published per batch")
    p.add_argument("bootstrap_servers")
    p.add_argument("topic")
    p.add_argument("out", help="folder for snapshots/, offsets/ and checkpoint/")
    p.add_argument("--interval", default="5 seconds")

    args = parser.parse_args(argv)
    spark = _session(args.master)

    if args.command == "failed-report":
        from loglens.plans.report_jobs import run_failed_request_report

        result = run_failed_request_report(spark, args.input, args.out, args.format)
        if result is None:
            print(f"input {args.input} does not exist; nothing written", file=sys.stderr)
        return 0
    if args.command == "report":
        jobs = _table_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; choose from {', '.join(sorted(jobs))}")
        df = jobs[args.job](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
        return 0
    if args.command == "configured-reports":
        from loglens.plans.report_jobs import report_entries, run_configured_reports
        from loglens.sources.tables import access_log, read_table

        entries = report_entries(read_table(spark, args.tables, "report_jobs"))
        run_configured_reports(spark, entries, access_log(spark, args.tables), args.out).show(truncate=False)
        return 0
    if args.command == "ingest":
        from loglens.plans.report_jobs import ingest_access_log
        from loglens.sources.tables import access_log

        ingest_access_log(access_log(spark, args.tables), args.table_out, args.quarantine_out)
        return 0
    if args.command == "topic-word-count":
        from loglens.streaming.jobs import start_topic_word_count_job

        out = args.out.rstrip("/")
        query = start_topic_word_count_job(spark, args.bootstrap_servers, args.topic, f"{out}/snapshots",
                                           f"{out}/offsets", f"{out}/checkpoint", args.interval)
        query.awaitTermination()
        return 0
    return 1


if __name__ == "__main__":
    sys.exit(main())
