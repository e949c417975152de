"""The command line: run the whole study, one query, or a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import BIN_MS, DEFAULT_THRESHOLDS, QualityThresholds, Settings
from gazeframe.plans.catalog import QUERIES, accepts_output_dir
from gazeframe.plans.full_run import list_tables, run_study
from gazeframe.plans.report import report_inline_statistics
from gazeframe.session import build_session
from gazeframe.sources.raw import SCHEMAS
from gazeframe.sources.store import TableStore
from gazeframe.streaming import coded_jobs, tracker_jobs
from gazeframe.streaming.onset_gaze import OnsetGazeJob
from gazeframe.streaming.refresh import TrialRescoringJob

STREAMS = {
    "tracker_landing": tracker_jobs.TrackerIngestionJob,
    "trackloss_monitor": tracker_jobs.TracklossMonitor,
    "media_showings": tracker_jobs.MediaPlaybackJob,
    "video_looks": tracker_jobs.VideoLookCountJob,
    "onset_gaze": OnsetGazeJob,
    "coded_time_course": coded_jobs.CodedTimeCourseJob,
    "coded_trial_scores": coded_jobs.CodedTrialScoringJob,
    "keeper_status": coded_jobs.InclusionStatusJob,
}

_DATA_HELP = "folder with one <table>.parquet per raw table"
_SHEETS_HELP = (
    "folder with the lab's <table>.csv files, for all tables but the tracker's export"
)


def _run_study_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    try:
        settings = Settings(
            QualityThresholds(*args.window, args.max_loss, args.min_trials), args.bin_ms
        )
    except ValueError as exc:
        raise SystemExit(str(exc)) from None
    return list_tables(
        run_study(spark, args.data_dir, args.output_dir, settings, args.sheets_dir)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    statistics_df = report_inline_statistics(
        spark, args.data_dir, args.run_dir, args.sheets_dir
    )
    TableStore(spark, args.output_dir).export_csv(
        report_inline_statistics=statistics_df
    )
    return statistics_df


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = QUERIES[args.name]
    store = TableStore(spark, args.output_dir)
    query_kwargs = (
        {"output_dir": store.path("side_tables")} if accepts_output_dir(query) else {}
    )
    result_df = store.write(args.name, query(spark, args.data_dir, **query_kwargs))
    if args.csv:
        store.export_csv(**{args.name: result_df})
    return result_df


def _run_stream_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_cls = STREAMS[args.name]
    options = {"data_dir": args.data_dir} if args.data_dir else {}
    try:
        inspect.signature(job_cls).bind(spark, args.folder, **options)
    except TypeError as exc:
        raise SystemExit(f"wrong options for {args.name}: {exc}") from None
    job = job_cls(spark, args.folder, **options)
    return job.follow(job.start(args.inbox, args.files_per_batch, args.every))


def _run_refresh_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = TrialRescoringJob(spark, args.folder, args.data_dir)
    job.apply(
        args.name, spark.read.schema(SCHEMAS["tracker_samples"]).parquet(args.delivery)
    )
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gazeframe", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the queries and streaming jobs")

    run = subparsers.add_parser(
        "run", help="run all five stages, resuming an earlier run"
    )
    run.add_argument("data_dir", help=_DATA_HELP)
    run.add_argument("output_dir")
    run.add_argument("--sheets-dir", help=_SHEETS_HELP)
    run.add_argument(
        "--window",
        nargs=2,
        type=int,
        default=DEFAULT_THRESHOLDS.window,
        help="start and end, in ms after the noun",
    )
    run.add_argument(
        "--max-loss",
        type=float,
        default=DEFAULT_THRESHOLDS.max_loss,
        help="share that a trial may lose",
    )
    run.add_argument(
        "--min-trials",
        type=int,
        default=DEFAULT_THRESHOLDS.min_trials,
        help="needed of each trial type",
    )
    run.add_argument(
        "--bin-ms", type=int, default=BIN_MS, help="width of the time bins"
    )
    run.set_defaults(action=_run_study_command)

    report = subparsers.add_parser(
        "report", help="export the numbers to quote from a finished run"
    )
    report.add_argument("data_dir", help=_DATA_HELP)
    report.add_argument("run_dir", help="the run's output folder")
    report.add_argument("output_dir")
    report.add_argument("--sheets-dir", help=_SHEETS_HELP)
    report.set_defaults(action=_report)

    query = subparsers.add_parser(
        "query", help="compute one table from the raw tables and store it"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir", help=_DATA_HELP)
    query.add_argument("output_dir")
    query.add_argument(
        "--csv", action="store_true", help="export the table as CSV as well"
    )
    query.set_defaults(action=_run_query_command)

    stream = subparsers.add_parser(
        "stream", help="keep a table current from a folder of deliveries"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox", help="folder into which Parquet files are delivered")
    stream.add_argument(
        "folder", help="folder for the job's table, state and checkpoint"
    )
    stream.add_argument("--data-dir", help=_DATA_HELP)
    stream.add_argument(
        "--every", help="keep running and poll this often, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(action=_run_stream_command)

    refresh = subparsers.add_parser(
        "refresh", help="rescore the participants in a tracker delivery"
    )
    refresh.add_argument(
        "name", help="the delivery's name; a name is applied only once"
    )
    refresh.add_argument("delivery", help="the delivery's Parquet file or folder")
    refresh.add_argument("folder", help="folder for the raw rows and the trial table")
    refresh.add_argument("--data-dir", required=True, help=_DATA_HELP)
    refresh.set_defaults(action=_run_refresh_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for kind, registry in (("query", QUERIES), ("stream", STREAMS)):
            for name, entry in registry.items():
                print(f"{kind} {name}: {inspect.getdoc(entry).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gazeframe").setLevel(logging.INFO)
    args.action(build_session(args.master), args).show(truncate=40)
