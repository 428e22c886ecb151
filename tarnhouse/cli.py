"""Command-line interface with one subcommand per schedulable job.

The exit status is 0 on success, and 1 if a blocking audit, a check or a required download failed.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.times import literal, utc_now
from tarnhouse.models import bronze
from tarnhouse.operators.rows import create_local_df
from tarnhouse.plans import (
    access,
    backfill,
    build,
    download,
    late_merge,
    raw_layer,
    reconcile,
    sales,
)
from tarnhouse.plans.economy import upsert_revisions
from tarnhouse.plans.lakehouse import Lakehouse
from tarnhouse.plans.stop_history import merge_snapshots
from tarnhouse.quality import suite
from tarnhouse.quality.checks import AuditFailed
from tarnhouse.quality.rules import CHECKS_BY_TABLE
from tarnhouse.reports import REPORTS
from tarnhouse.session import build_session
from tarnhouse.sources import compaction
from tarnhouse.sources.endpoints import cross_join_runs
from tarnhouse.sources.fetch import FetchFailed, HttpResponseProvider
from tarnhouse.storage.scratch import materialize
from tarnhouse.streaming.jobs import JOBS, start_job
from tarnhouse.streaming.runner import Sink

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        options.run(spark or build_session(options.master), options)
    except (AuditFailed, FetchFailed) as exc:
        log.error("%s failed: %s", options.command, exc)
        return 1
    return 0


def _poll(spark: SparkSession, options: Namespace) -> None:
    """Load new sales files from a landing folder into the raw and bronze tables."""
    lake = Lakehouse(spark, options.lake)
    sales.load_dropped_sales(lake, options.landing, on_failure=options.on_failure)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Download a web source and land it in the raw layer."""
    lake = Lakehouse(spark, options.lake)
    source = options.source
    if options.replies:
        download.land(
            lake, source, spark.read.parquet(options.replies), options.on_failure
        )
        return
    requests = download.WEB_SOURCES[source].requests(spark, options.subjects)
    run_requests = cross_join_runs(requests, [options.run_at])
    provider = HttpResponseProvider(tasks=options.tasks)
    try:
        download.ingest(lake, source, run_requests, provider, options.on_failure)
    except FetchFailed:
        log.error("resume this run with --run-at %s", options.run_at.isoformat())
        raise


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in each daily partition of the raw sales table."""
    raw_table = raw_layer.raw_tables(Lakehouse(spark, options.lake))["csv_sales"]
    compaction.compact(raw_table, options.start, options.end, options.file_mib * 2**20)


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Delete wrongly loaded sales files from the raw and bronze tables."""
    filenames = create_local_df(spark, zip(options.names), {"_filename": "string"})
    report = reconcile.withdraw_and_report(Lakehouse(spark, options.lake), filenames)
    _write_or_show(report.filter("withdrawn_lines > 0").orderBy("sale_date"), options)


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile row counts per sales file across the raw, bronze and silver layers."""
    _write_or_show(
        reconcile.reconcile_layer_counts(Lakehouse(spark, options.lake)), options
    )


def _build(spark: SparkSession, options: Namespace) -> None:
    """Refresh all bronze tables over a date range and report each model's row count."""
    lake = Lakehouse(spark, options.lake)
    raw_tables = raw_layer.read_raw(
        lake, [model.source for model in bronze.MODELS.values()]
    )
    build_output = build.build_models(
        lake, raw_tables, options.start, options.end, options.on_failure
    )
    _write_or_show(build_output.result, options)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Recompute a date range in one bronze table."""
    job = _resolve_bronze_job(Lakehouse(spark, options.lake), options.model)
    bronze.refresh_range(*job, options.start, options.end, options.on_failure)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill one bronze table in batches, resuming where the previous run stopped."""
    lake = Lakehouse(spark, options.lake)
    job = _resolve_bronze_job(lake, options.model)
    state = lake.state(f"backfill/{options.model}")
    batch_log = backfill.backfill(
        *job, state, options.on_failure, batches_per_commit=options.batches
    )
    _write_or_show(batch_log.orderBy("batch_start"), options)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge raw rows loaded since the last merge into one bronze table."""
    lake = Lakehouse(spark, options.lake)
    job = _resolve_bronze_job(lake, options.model)
    state = lake.state(f"merge/{options.model}")
    late_merge.merge_late_arrivals(*job, state, options.until, options.on_failure)


def _revisions(spark: SparkSession, options: Namespace) -> None:
    """Upsert indicator snapshots from a date range into the current indicators table."""
    lake = Lakehouse(spark, options.lake)
    raw_df = raw_layer.raw_tables(lake)["indicator_values"].read()
    snapshots = raw_df.filter(
        raw_df["ingest_date"].between(literal(options.start), literal(options.end))
    )
    upsert_revisions(snapshots, lake.stored("current_indicators"))


def _stop_history(spark: SparkSession, options: Namespace) -> None:
    """Merge new stop snapshots into the history of when each stop opened, changed and closed."""
    lake = Lakehouse(spark, options.lake)
    stops = raw_layer.raw_tables(lake)["gtfs_stops"].read()
    _write_or_show(merge_snapshots(stops, lake.stored("stop_history")), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as raw Parquet files arrive in the input folders."""
    lake = Lakehouse(spark, options.lake)
    table_name = f"stream_{options.job}"
    sink = Sink(
        lake.stored(table_name), lake.state(table_name), options.interval, options.daily
    )
    _write_or_show(
        start_job(spark, options.job, options.folders, sink).when_done(), options
    )


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run all quality checks on the raw tables, or show the rows that fail one check."""
    tables = raw_layer.read_raw(Lakehouse(spark, options.lake), CHECKS_BY_TABLE)
    if options.offenders:
        _write_or_show(suite.get_failing_rows(tables, options.offenders), options)
        return
    check_results = materialize(suite.run_all_checks(tables))
    _write_or_show(check_results.orderBy("check_name"), options)
    if failed_checks := dict(
        check_results.filter("NOT passed").drop("passed").collect()
    ):
        raise AuditFailed(failed_checks)


def _register(spark: SparkSession, options: Namespace) -> None:
    """Register the raw folders as external tables in a database that later commands can use."""
    access.register(Lakehouse(spark, options.lake), options.database)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the raw tables and the bronze, silver and gold models by name."""
    _write_or_show(
        access.run_sql(Lakehouse(spark, options.lake), options.statement), options
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report over a folder of input tables, such as a lakehouse's raw layer."""
    _write_or_show(REPORTS[options.name](spark, options.tables), options)


def _resolve_bronze_job(
    lake: Lakehouse, model_name: str
) -> tuple[bronze.BronzeModel, DataFrame, str]:
    """Return the named bronze model, its source DataFrame and its target path."""
    model = bronze.MODELS[model_name]
    return (
        model,
        raw_layer.raw_tables(lake)[model.source].read(),
        lake.stored(model_name),
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    lake_args, model_args, date_args, audit_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake_args.add_argument("lake", help="the lakehouse's folder or URI")
    model_args.add_argument("model", choices=bronze.MODELS)
    date_args.add_argument(
        "--start", type=date.fromisoformat, default=date.min, help="the first day"
    )
    date_args.add_argument(
        "--end", type=date.fromisoformat, default=date.max, help="the last day"
    )
    audit_args.add_argument(
        "--on-failure",
        choices=["report", "block"],
        default="report",
        help="whether a failed audit is only logged, or keeps the rows from being written",
    )
    output_args.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=40, help="the rows to print without --output"
    )

    parser = ArgumentParser("tarnhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("poll", _poll, lake_args, audit_args).add_argument(
        "landing", help="the watched folder"
    )
    add_command("compact", _compact, lake_args, date_args).add_argument(
        "--file-mib",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
        help="the size to aim at",
    )
    add_command("withdraw", _withdraw, lake_args, output_args).add_argument(
        "names", nargs="+", help="file names"
    )
    add_command("reconcile", _reconcile, lake_args, output_args)

    ingest = add_command("ingest", _ingest, lake_args)
    ingest.add_argument("source", choices=raw_layer.LANDING_JOBS)
    ingest.add_argument(
        "--subjects", help="a CSV list of the countries, cities, datasets or feeds"
    )
    ingest.add_argument(
        "--tasks", type=int, help="downloading tasks; by default one per core"
    )
    ingest.add_argument(
        "--on-failure", choices=["skip", "fail"], help="what a failed request does"
    )
    ingest.add_argument(
        "--replies", help="land these stored replies instead of downloading"
    )
    ingest.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the run's UTC start; give that of a failed run to fetch only what it lacks",
    )

    add_command("build", _build, lake_args, date_args, audit_args, output_args)
    add_command("refresh", _refresh, lake_args, model_args, date_args, audit_args)
    add_command(
        "backfill", _backfill, lake_args, model_args, audit_args, output_args
    ).add_argument(
        "--batches",
        type=int,
        default=1,
        help="the batches to write and record together",
    )
    add_command("merge", _merge, lake_args, model_args, audit_args).add_argument(
        "--until",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="leave the loads from this UTC time on for a later merge",
    )

    add_command("revisions", _revisions, lake_args, date_args)
    add_command("stop-history", _stop_history, lake_args, output_args)

    stream = add_command("stream", _stream, lake_args, output_args)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "folders", nargs="+", help="one for each stream, sales before weather"
    )
    stream.add_argument(
        "--interval", help="such as '15 minutes'; without it, catch up and end"
    )
    stream.add_argument(
        "--daily", action="store_true", help="partition by day and not by month"
    )

    check_names = [
        name for table_suite in CHECKS_BY_TABLE.values() for name in table_suite.names
    ]
    add_command("check", _check, lake_args, output_args).add_argument(
        "--offenders", choices=check_names
    )
    add_command("register", _register, lake_args).add_argument(
        "--database", default=access.DEFAULT_DATABASE
    )
    add_command("sql", _sql, lake_args, output_args).add_argument("statement")

    reports = add_command("report", _report).add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query in REPORTS.items():
        report = reports.add_parser(name, parents=[output_args], help=query.__doc__)
        report.add_argument("tables", help="the folder that holds the input tables")
    return parser
