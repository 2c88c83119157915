"""CLI with one subcommand per scheduled step. A step exits with code 1 if it fails or finds problems."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from kerbline.catalog import discover_queries
from kerbline.ingest.fetching import RESPONSE_TABLE, run_weekly
from kerbline.ingest.inventory import audit
from kerbline.ingest.landing import LandingStore
from kerbline.ingest.raw_load import load_raw_tables
from kerbline.ingest.runs import ingest
from kerbline.ingest.settings import DEFAULT_SETTINGS, IngestSettings
from kerbline.ingest.takeover import take_over_store
from kerbline.merges.current import open_current_table
from kerbline.merges.refresh import open_mart_log
from kerbline.plans.models import COMPARED_DRIVERS, ModelCatalog
from kerbline.quality.checks import CHECK_ID, run_checks
from kerbline.quality.suite import build_check_suite
from kerbline.session import build_session
from kerbline.sources.schemas import RAW_KEYS
from kerbline.sources.service import HttpService
from kerbline.sources.tables import TableFolder
from kerbline.streaming.queries import STREAM_JOBS


def main(argv: Sequence[str]) -> int:
    """Parse the arguments, run the selected command and return its exit code."""
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _ingest(options: Namespace) -> int:
    """Fetch and land recent sessions; without --base-url, land the responses already in the archive."""
    spark = build_session()
    archive = TableFolder(spark, options.archive_dir)
    store = LandingStore(spark, options.landing_dir)
    settings = IngestSettings(
        lookback_days=options.lookback_days, drivers=tuple(options.drivers)
    )
    if options.base_url:
        service = HttpService(options.base_url, parallel_calls=options.parallel_calls)
        report = run_weekly(service, archive, store, settings, options.run_time)
    else:
        report = ingest(archive.read(RESPONSE_TABLE), store, settings, options.run_time)
    print(
        f"{report.landed.count()} partitions landed, {report.pending.count()} still pending"
    )
    return 1 if report.failed_runs else 0


def _load(options: Namespace) -> int:
    """Load complete partitions into the raw tables."""
    spark = build_session()
    store = LandingStore(spark, options.landing_dir)
    if store.manifest().isEmpty():
        print(f"Nothing has been landed in {store.root}")
        return 1
    print(
        f"{load_raw_tables(store, TableFolder(spark, options.raw_dir)).count()} partitions loaded"
    )
    return 0


def _audit(options: Namespace) -> int:
    """Validate the files of every landing partition against its completion marker."""
    store = LandingStore(build_session(), options.landing_dir)
    state_counts = dict(audit(store.objects()).groupBy("state").count().collect())
    print(
        ", ".join(f"{count} {state}" for state, count in sorted(state_counts.items()))
        or "The store is empty"
    )
    return 0 if set(state_counts) <= {"complete"} else 1


def _adopt(options: Namespace) -> None:
    """Adopt another tool's landing store: land the archive's pending partitions, then load all complete ones."""
    spark = build_session()
    responses = TableFolder(spark, options.archive_dir).read_or_empty(RESPONSE_TABLE)
    folders = take_over_store(
        LandingStore(spark, options.landing_dir),
        responses,
        TableFolder(spark, options.raw_dir),
    )
    print(
        ", ".join(
            f"{count} {state}"
            for state, count in sorted(folders.groupBy("state").count().collect())
        )
    )


def _build(options: Namespace) -> None:
    """Rebuild the marts from the raw tables."""
    spark = build_session()
    ModelCatalog(spark, options.raw_dir, options.drivers).build(
        TableFolder(spark, options.warehouse_dir)
    )


def _check(options: Namespace) -> int:
    """Run the data quality checks on the raw tables and built marts, and list the failures."""
    spark = build_session()
    models = ModelCatalog(spark, options.raw_dir, options.drivers)
    checks = build_check_suite(options.drivers)
    models.use_marts_of(TableFolder(spark, options.warehouse_dir))
    failed_checks = sorted(
        run_checks(models, checks)
        .filter("NOT passed")
        .select(*CHECK_ID, "failures")
        .collect()
    )
    for model, check_name, column, failures in failed_checks:
        print(f"{model}.{column} {check_name}: {failures}")
    print(f"{len(checks) - len(failed_checks)} of {len(checks)} checks passed")
    return 1 if failed_checks else 0


def _stream(options: Namespace) -> None:
    """Run a streaming job over all available input, or keep it running on a trigger interval with --every."""
    job = STREAM_JOBS[options.job](
        build_session(), options.data_dir, options.output_dir
    )
    job.start(options.every).awaitTermination()


def _compact(options: Namespace) -> None:
    """Compact the tables that merge and streaming jobs append to; safe while those jobs are running."""
    spark = build_session()
    output = TableFolder(spark, options.output_dir)
    stream_tables = (
        table
        for job in STREAM_JOBS.values()
        for table in job(spark, output.root, output.root).tables()
    )
    for table in (
        *(open_current_table(output, name) for name in RAW_KEYS),
        open_mart_log(output),
        *stream_tables,
    ):
        table.compact()


def _query(options: Namespace) -> None:
    """Run a query and show its first rows, or write the full result to a new folder with --save-to."""
    result = discover_queries()[options.name](build_session(), options.data_dir)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=False)


def _list(options: Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *dir_flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in dir_flags:
            subparser.add_argument(flag, required=True, metavar="FOLDER")
        return subparser

    ingest_parser = add_command("ingest", _ingest, "--archive-dir", "--landing-dir")
    ingest_parser.add_argument("--base-url", help="address of the timing service")
    ingest_parser.add_argument(
        "--parallel-calls", type=int, default=HttpService.parallel_calls
    )
    ingest_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="by default now, or all archived runs",
    )
    ingest_parser.add_argument(
        "--lookback-days", type=int, default=DEFAULT_SETTINGS.lookback_days
    )
    ingest_parser.add_argument(
        "--drivers", type=int, nargs="+", default=DEFAULT_SETTINGS.drivers
    )

    add_command("load", _load, "--landing-dir", "--raw-dir")
    add_command("audit", _audit, "--landing-dir")
    add_command("adopt", _adopt, "--archive-dir", "--landing-dir", "--raw-dir")
    for name, handler in (("build", _build), ("check", _check)):
        mart_parser = add_command(name, handler, "--raw-dir", "--warehouse-dir")
        mart_parser.add_argument(
            "--drivers", type=int, nargs="+", default=COMPARED_DRIVERS
        )

    stream_parser = add_command("stream", _stream, "--data-dir", "--output-dir")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("--every", help="an interval such as '1 minute'")
    add_command("compact", _compact, "--output-dir")

    query_parser = add_command("query", _query, "--data-dir")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--save-to", metavar="FOLDER")
    add_command("list", _list)
    return parser
