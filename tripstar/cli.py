"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripstar.functions.messages import STAGES
from tripstar.plans import maintenance, quarantine, weekly_report
from tripstar.plans.counts import BatchStateError
from tripstar.plans.load import (
    BatchesRejected,
    backlog,
    load_batch,
    load_batches,
    upload,
)
from tripstar.plans.reporting import REPORTS, run_report
from tripstar.queries import discover_queries
from tripstar.queries.inputs import STAR_TABLES, table
from tripstar.runtime import session_builder
from tripstar.schemas import (
    STATUS_SCHEMA,
    STATUS_TABLE,
    TRIP_SCHEMA,
    make_string_schema,
)
from tripstar.sources import catalog
from tripstar.sources.database import JDBC_CONF_PREFIX, VARCHAR_LENGTH, Database
from tripstar.sources.lake import Lake
from tripstar.sources.landing import BatchAlreadyLanded
from tripstar.sources.tables import ChangeInProgress
from tripstar.streaming import status, trips
from tripstar.streaming.arrivals import read_file_stream

Arguments = argparse.Namespace

TRIP_STREAMS = {
    "weekly-average": trips.WeeklyAverage,
    "first-deliveries": trips.TripDeduplicator,
}
LOG_STREAMS = {
    "status": status.LoadStatus,
    "durations": status.StageDurations,
    "stalled": status.StalledRuns,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if the input was rejected."""
    args = _build_parser().parse_args(argv)
    spark = session_builder(f"tripstar {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except (
        BatchesRejected,
        BatchAlreadyLanded,
        BatchStateError,
        ChangeInProgress,
        FileNotFoundError,
    ) as error:
        print(f"tripstar: {error}", file=sys.stderr)
        return 1
    return 0


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.root, Database.from_settings(spark))


def _database(spark: SparkSession) -> Database:
    return Database.from_settings(spark) or sys.exit(
        f"tripstar: this command needs the setting {JDBC_CONF_PREFIX}url"
    )


def _deliver(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=80)


def _upload(spark: SparkSession, args: Arguments) -> None:
    """Land a local CSV file and load it."""
    lake = _open_lake(spark, args)
    batch_id, run_id = upload(lake, args.file, args.batch_id)
    print(json.dumps({"batch_id": batch_id, "run_id": run_id}))
    if not args.land_only:
        load_batch(lake, batch_id, run_id)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Run all stages of the load, or some, for landed batches. Running it again resumes a stopped load."""
    lake = _open_lake(spark, args)
    batch_ids = args.batch_id or backlog(lake)
    stages = [stage for stage in STAGES if not args.stage or stage.name in args.stage]
    load_batches(
        lake,
        batch_ids,
        stages,
        run_ids=args.run_id,
        drop_copies=args.drop_copies,
        publish=args.publish,
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write landed batches to the raw layer without their bad records, and show all records set aside."""
    lake = _open_lake(spark, args)
    quarantine.quarantine_bad_records(lake, lake.landing.read_lines(args.batch_id))
    _deliver(quarantine.read_quarantined_records(lake), args)


def _import_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Start the star from the exported tables of an existing warehouse."""
    maintenance.adopt(
        _open_lake(spark, args),
        {name: table(spark, args.data_dir, name) for name in STAR_TABLES},
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Replace the serving copies of the dimensions and the fact."""
    maintenance.publish_star(_open_lake(spark, args))


def _publish_months(spark: SparkSession, args: Arguments) -> None:
    """Replace in the database only the months of the fact that some batches touch."""
    print(
        json.dumps(
            {
                "months": maintenance.publish_months(
                    _open_lake(spark, args), _database(spark), args.batch_id
                )
            }
        )
    )


def _create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create the database's schemas and tables, unless they exist."""
    _database(spark).declare(args.varchar_length)


def _export_to_catalog(spark: SparkSession, args: Arguments) -> None:
    """Copy the star and the status log to declared tables of the catalog, and the fact to a bucketed one as well."""
    lake = _open_lake(spark, args)
    location = (lake.root / "catalog").path
    star_dfs = {
        name: star_table.read() for name, star_table in lake.star_tables.items()
    }
    catalog.declare_tables(spark, location)
    catalog.overwrite_tables(spark, {**star_dfs, STATUS_TABLE: lake.log.read()})
    catalog.write_bucketed_fact(
        lake.fact.read(),
        "trips.facttrips_clustered",
        f"{location}/clustered",
        args.buckets,
    )


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Recompute the star from the raw layer alone, and publish it."""
    maintenance.rebuild_star(_open_lake(spark, args))
    _publish(spark, args)


def _deduplicate_star(spark: SparkSession, args: Arguments) -> None:
    """Reduce the star to one row per key and per cell, and publish it."""
    maintenance.repair_star(_open_lake(spark, args))
    _publish(spark, args)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Find which of the raw batches behind an adopted fact it lost or doubled, put that right and publish the star."""
    lake = _open_lake(spark, args)
    maintenance.correct_miscounts(lake, args.batch_id)
    _publish(spark, args)
    _deliver(lake.corrections.read(), args)


def _merge_labels(spark: SparkSession, args: Arguments) -> None:
    """Give one key to labels that differ only in outer spaces or Unicode composition, and publish the star."""
    maintenance.merge_label_variants(_open_lake(spark, args))
    _publish(spark, args)


def _retract(spark: SparkSession, args: Arguments) -> None:
    """Take batches out of the fact, by default those that repeat an earlier one, and publish the star."""
    lake = _open_lake(spark, args)
    retracted = (
        maintenance.retract(lake, args.batch_id)
        if args.batch_id
        else maintenance.retract_resubmissions(lake)
    )
    print(json.dumps({"retracted": retracted}))
    _publish(spark, args)


def _refresh_weekly_report(spark: SparkSession, args: Arguments) -> None:
    """Bring the stored weekly report up to date with batches that have been loaded or retracted."""
    weekly_report.refresh_report(_open_lake(spark, args), args.batch_id)


def _report_weekly_average(spark: SparkSession, args: Arguments) -> None:
    """Report the weekly average trips of one region over a period."""
    _deliver(
        weekly_report.build_region_report(
            _open_lake(spark, args), args.region, args.first_day, args.last_day
        ),
        args,
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report on the lake's current tables."""
    _deliver(run_report(_open_lake(spark, args), args.name, **args.options), args)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run an SQL query on the views facttrips, dimregions, dimdatasources, facttrips_labelled and trips_load."""
    lake = _open_lake(spark, args)
    catalog.register_views(*lake.star())
    lake.log.read().createOrReplaceTempView(STATUS_TABLE)
    _deliver(spark.sql(args.statement), args)


def _stream_trips(spark: SparkSession, args: Arguments) -> None:
    """Process trip files as they arrive in a folder."""
    lake = _open_lake(spark, args)
    read_as_strings = (
        args.job == "load" and args.format == "csv"
    )  # The raw layer preserves unparseable values.
    stream_df = read_file_stream(
        spark,
        args.inbox,
        make_string_schema(TRIP_SCHEMA.names) if read_as_strings else TRIP_SCHEMA,
        args.format,
    )
    if args.job == "load":
        trips.load_star(
            stream_df, lake, every=args.every, publish=args.publish
        ).awaitTermination()
    else:
        TRIP_STREAMS[args.job](lake.reports / args.job).start(
            stream_df, args.every
        ).awaitTermination()


def _watch_status_log(spark: SparkSession, args: Arguments) -> None:
    """Keep a table about load runs in step with the lake's status log, and show it once the log is drained."""
    lake = _open_lake(spark, args)
    job = LOG_STREAMS[args.job](lake.reports / args.job)
    job.start(
        read_file_stream(spark, lake.log.folder.path, STATUS_SCHEMA), args.every
    ).awaitTermination()
    _deliver(job.read(), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on a folder of exported tables."""
    _deliver(discover_queries()[args.name](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    lake_opts, batch_opts, output_opts, trigger_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake_opts.add_argument(
        "--root",
        required=True,
        help="the lake's folder, on storage that all executors share",
    )
    batch_opts.add_argument("--batch-id", required=True, nargs="+")
    output_opts.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_opts.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    trigger_opts.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of ending",
    )

    parser = argparse.ArgumentParser(
        prog="tripstar", description="Load, maintain and report on a trip warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    upload_parser = add_command("upload", _upload, lake_opts)
    upload_parser.add_argument("file")
    upload_parser.add_argument("--batch-id", help="by default the current time")
    upload_parser.add_argument(
        "--land-only", action="store_true", help="leave the load to a later command"
    )

    load_parser = add_command("load", _load, lake_opts)
    load_parser.add_argument(
        "--batch-id",
        nargs="+",
        help="by default all landed batches that the fact hasn't counted",
    )
    load_parser.add_argument(
        "--run-id",
        nargs="+",
        help="what to log each batch under; by default its own id",
    )
    load_parser.add_argument(
        "--stage", nargs="+", choices=[stage.name for stage in STAGES]
    )
    load_parser.add_argument(
        "--drop-copies",
        action="store_true",
        help="count a trip once however often it is delivered",
    )
    load_parser.add_argument(
        "--no-publish",
        dest="publish",
        action="store_false",
        help="leave the serving copies alone",
    )

    add_command("quarantine", _quarantine, lake_opts, batch_opts, output_opts)
    add_command("adopt", _import_warehouse, lake_opts).add_argument("data_dir")
    add_command("publish", _publish, lake_opts)
    add_command("publish-months", _publish_months, lake_opts, batch_opts)
    add_command("declare", _create_tables).add_argument(
        "--varchar-length", type=int, default=VARCHAR_LENGTH
    )
    add_command("catalog", _export_to_catalog, lake_opts).add_argument(
        "--buckets", type=int, default=catalog.BUCKETS
    )
    add_command("rebuild", _rebuild, lake_opts)
    add_command("repair", _deduplicate_star, lake_opts)
    add_command("retract", _retract, lake_opts).add_argument("--batch-id", nargs="+")
    add_command("correct", _reconcile, lake_opts, batch_opts, output_opts)
    add_command("merge-labels", _merge_labels, lake_opts)
    add_command("refresh", _refresh_weekly_report, lake_opts, batch_opts)

    weekly_parser = add_command(
        "weekly", _report_weekly_average, lake_opts, output_opts
    )
    weekly_parser.add_argument("region")
    weekly_parser.add_argument("first_day", type=date.fromisoformat)
    weekly_parser.add_argument("last_day", type=date.fromisoformat)

    report_parser = add_command("report", _report, lake_opts, output_opts)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help='as JSON, such as \'{"name": "kiosk"}\'',
    )

    add_command("sql", _run_sql, lake_opts, output_opts).add_argument("statement")

    stream_parser = add_command("stream", _stream_trips, lake_opts, trigger_opts)
    stream_parser.add_argument("job", choices=["load", *TRIP_STREAMS])
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    stream_parser.add_argument(
        "--publish",
        action="store_true",
        help="replace the serving copies after every load",
    )

    add_command(
        "watch", _watch_status_log, lake_opts, trigger_opts, output_opts
    ).add_argument("job", choices=LOG_STREAMS)

    query_parser = add_command("query", _run_query, output_opts)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help=", ".join(sorted(discover_queries())),
    )
    query_parser.add_argument("data_dir")
    return parser
