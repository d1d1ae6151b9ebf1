"""Command-line interface. Run `python -m calltrail --help` for usage."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from calltrail.functions.display import format_as_strings
from calltrail.jobs.ingest import ingest
from calltrail.jobs.search import get_record, run_search
from calltrail.jobs.search_request import MAX_PAGE_SIZE, InvalidRequest, SearchRequest
from calltrail.plans import all_plans
from calltrail.session import build_session
from calltrail.sources.bucket import read_logs, register_views
from calltrail.sources.feed import BYTES_PER_BATCH, FEED_FORMATS
from calltrail.streaming.archive import start_archive
from calltrail.streaming.ingest import start_ingest
from calltrail.streaming.live_table import BATCH_INTERVAL

# Parsers for `--set NAME=VALUE`, keyed by the plan parameter's type annotation.
_VALUE_PARSERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    SearchRequest: SearchRequest.from_json,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for a missing record, 2 for an invalid request."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("calltrail").setLevel(logging.INFO)
    try:
        return options.action(options) or 0
    except (InvalidRequest, argparse.ArgumentTypeError) as exc:
        print(f"calltrail: {exc}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="calltrail", description="An LLM gateway's audit trail."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    feed_help = "file or folder of change records"
    bucket_help = "folder that holds logs/ and errors/"
    ingest_parser = add_command("ingest", _ingest, source=feed_help, bucket=bucket_help)
    progress_help = "folder of progress"
    stream_parser = add_command(
        "stream", _stream, source=feed_help, bucket=bucket_help, progress=progress_help
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="instead of --bytes-per-batch"
    )
    archive_parser = add_command(
        "archive",
        _archive,
        bucket=bucket_help,
        archive="its archive",
        progress=progress_help,
    )
    for feed_parser in (ingest_parser, stream_parser):
        feed_parser.add_argument(
            "--format", choices=FEED_FORMATS, default=FEED_FORMATS[0]
        )
    for microbatch_parser in (stream_parser, archive_parser):
        microbatch_parser.add_argument(
            "--bytes-per-batch", type=int, default=BYTES_PER_BATCH
        )
        microbatch_parser.add_argument(
            "--seconds", type=float, default=BATCH_INTERVAL.total_seconds()
        )
        microbatch_parser.add_argument(
            "--catch-up", action="store_true", help="end once no input is left"
        )

    search_parser = add_command(
        "search", _search, bucket=bucket_help, request="the request as a JSON object"
    )
    search_parser.add_argument("--token", help="next_token of the page before")
    search_parser.add_argument(
        "--results", help="new folder to store the page in, as CSV"
    )
    add_command("record", _record, bucket=bucket_help, id="the call's id")
    sql_parser = add_command(
        "sql", _sql, bucket=bucket_help, statement="a query in Spark SQL"
    )

    add_command("plans", _plans)
    run_parser = add_command(
        "run",
        _run,
        plan="a name listed by `plans`",
        data_dir="folder of Parquet tables",
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", dest="values"
    )
    for query_parser in (sql_parser, run_parser):
        query_parser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def _ingest(options: argparse.Namespace) -> None:
    """Publish a batch of change records."""
    _print_json(
        asdict(ingest(build_session(), options.source, options.bucket, options.format))
    )


def _stream(options: argparse.Namespace) -> None:
    """Publish change records as they arrive."""
    start_ingest(
        build_session(),
        options.source,
        options.bucket,
        options.progress,
        feed_format=options.format,
        files_per_batch=options.files_per_batch,
        **_batch_options(options),
    ).awaitTermination()


def _archive(options: argparse.Namespace) -> None:
    """Load a bucket's log files into a columnar archive as they arrive."""
    paths = options.bucket, options.archive, options.progress
    start_archive(build_session(), *paths, **_batch_options(options)).awaitTermination()


def _batch_options(options: argparse.Namespace) -> dict[str, Any]:
    interval = None if options.catch_up else timedelta(seconds=options.seconds)
    return {"bytes_per_batch": options.bytes_per_batch, "interval": interval}


def _search(options: argparse.Namespace) -> None:
    """Print one page of a search."""
    request = SearchRequest.from_json(options.request)
    logs_df = read_logs(build_session(), options.bucket, request.months)
    page = run_search(
        logs_df, request, token=options.token, results_path=options.results
    )
    results = [row.asDict() for row in sorted(format_as_strings(page.rows).collect())]
    _print_json(
        {"results": results, "count": page.count, "next_token": page.next_token}
    )


def _record(options: argparse.Namespace) -> int:
    """Print the newest full record with an id."""
    record = get_record(read_logs(build_session(), options.bucket), options.id)
    _print_json({"record": record and record.asDict()})
    return 0 if record else 1


def _sql(options: argparse.Namespace) -> None:
    """Query a bucket as the views audit_logs and audit_errors; show 200 rows or store all."""
    spark = build_session()
    register_views(spark, options.bucket)
    result_df = spark.sql(options.statement)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(MAX_PAGE_SIZE, truncate=False)


def _plans(_: argparse.Namespace) -> None:
    """List the plans and their parameters."""
    for name, plan in all_plans().items():
        print(name, *[f"[{parameter}]" for parameter in _get_parameter_types(plan)])
        print(f"    {plan.__doc__}")


def _run(options: argparse.Namespace) -> None:
    """Run a plan, and show its first rows or store all of them."""
    plan = all_plans().get(options.plan)
    if plan is None:
        raise argparse.ArgumentTypeError(
            f"no plan is called {options.plan!r}; see `plans`"
        )
    plan_kwargs = dict(
        _parse_parameter(plan, assignment) for assignment in options.values
    )
    result_df = plan(build_session(), options.data_dir, **plan_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _get_parameter_types(plan: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return the type annotations of a plan's optional parameters, keyed by name."""
    parameters = inspect.signature(plan).parameters.values()
    return {p.name: p.annotation for p in parameters if p.default is not p.empty}


def _parse_parameter(
    plan: Callable[..., DataFrame], assignment: str
) -> tuple[str, Any]:
    name, _, raw_value = assignment.partition("=")
    parameter_types = _get_parameter_types(plan)
    if name not in parameter_types:
        raise argparse.ArgumentTypeError(f"{plan.__name__} has no parameter {name!r}")
    try:
        return name, _VALUE_PARSERS.get(parameter_types[name], str)(raw_value)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(f"{name}: {exc}") from exc


def _print_json(payload: dict) -> None:
    print(json.dumps(payload, ensure_ascii=False))
