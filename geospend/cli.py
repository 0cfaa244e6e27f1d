"""Command-line interface with one subcommand per job and per named query.

Subcommand options are generated from function signatures, so ``--help`` stays in sync.
"""

import argparse
import functools
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from geospend.jobs import address_batches, downloads, end_to_end, loads
from geospend.jobs.district_layer import build_district_layer
from geospend.jobs.expiry import expire_versions
from geospend.jobs.geocoded import (
    geocode_by_exchange,
    request_new_addresses,
    update_geocoded,
)
from geospend.jobs.intake import quarantine_records
from geospend.jobs.map_store import MapStore
from geospend.jobs.master import build_master
from geospend.jobs.recurring_update import run_update
from geospend.jobs.summary_feed import SummaryFeed
from geospend.operators.cleaning import clean_transactions
from geospend.operators.fallback import gazetteer_centroids
from geospend.operators.geocoding import geocode, geocode_from_responses
from geospend.plans import (
    geocoding,
    geography,
    maps,
    procurement,
    spending,
    transactions,
)
from geospend.plans.inputs import Inputs
from geospend.schemas import INPUT_SCHEMAS
from geospend.session import build_session
from geospend.sinks.exports import write_csv
from geospend.sinks.tables import write_version
from geospend.sources.archives import list_archives, build_member_report
from geospend.sources.files import make_folder
from geospend.sources.folders import list_files
from geospend.sources.geocoder_files import read_requests, read_response_lines
from geospend.sources.geography import read_county_gazetteer, read_zcta_gazetteer
from geospend.sources.listings import read_listings
from geospend.sources.tables import read_table
from geospend.spatial.windows import Window
from geospend.streaming import (
    archive_ingest,
    district_totals,
    geocoder_progress,
    new_addresses,
)
from geospend.streaming.runner import read_input_stream

log = logging.getLogger(__name__)


def plan_downloads(
    spark: SparkSession,
    listings: str,
    archives: str,
    target: str,
    as_of: date | None = None,
) -> DataFrame:
    """List the archives in the saved listings that have not been downloaded yet."""
    listings_df = read_listings(spark, listings)
    downloaded_df = list_files(spark, archives)
    return downloads.plan_downloads(
        listings_df, downloaded_df, as_of or date.today(), target
    )


def report_archives(spark: SparkSession, source: str, target: str) -> None:
    """Write a CSV report on the readable content of each archive member in a directory."""
    report_df = build_member_report(list_archives(spark, source))
    log.info("wrote %s", write_csv(report_df, target))


def geocode_file(
    spark: SparkSession,
    source: str,
    address_points: str,
    target: str,
    responses: str | None = None,
    columns: Sequence[str] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Geocode an address CSV in batches, resuming from saved results.

    Map its columns with ``--columns source_name=target_name ...``. Compressed files require
    ``--no-line-breaks``, which does not support multiline fields.
    """
    column_mapping = dict(pair.rsplit("=", 1) for pair in columns)
    return address_batches.geocode_address_file(
        spark,
        source,
        target,
        _read_input(spark, address_points, "address_points"),
        read_response_lines(spark, responses) if responses else None,
        column_mapping or address_batches.DEFAULT_COLUMN_MAPPING,
        line_breaks=line_breaks,
    )


def request_geocodes(
    spark: SparkSession, master: str, geocoded: str, target: str
) -> None:
    """Write external geocoder request files for addresses missing from the geocoded table."""
    request_new_addresses(read_table(spark, master), geocoded, target)


def geocode_master(
    spark: SparkSession,
    master: str,
    county_gazetteer: str,
    zcta_gazetteer: str,
    target: str,
    address_points: str | None = None,
    responses: str | None = None,
    null_safe: bool = False,
    seed: str | None = None,
) -> DataFrame:
    """Build or refresh the geocoded table from the master table and the zipped gazetteers.

    New addresses are looked up in an address points table, or in a directory of external geocoder
    responses to the files written by request-geocodes. The first run can be bootstrapped from the
    geocoded Parquet table at ``--seed``.
    """
    if bool(address_points) == bool(responses):
        raise ValueError("give either --address-points or --responses")
    if responses:
        responses_df = read_response_lines(spark, responses)
        geocoder = functools.partial(geocode_from_responses, responses=responses_df)
    else:
        points_df = _read_input(spark, address_points, "address_points")
        geocoder = functools.partial(geocode, address_points=points_df)
    centroids_df = _read_centroids(spark, county_gazetteer, zcta_gazetteer)
    seed_df = read_table(spark, seed) if seed else None
    return update_geocoded(
        read_table(spark, master), geocoder, centroids_df, target, null_safe, seed_df
    )


def exchange_geocodes(
    spark: SparkSession,
    master: str,
    responses: str,
    county_gazetteer: str,
    zcta_gazetteer: str,
    target: str,
    sent: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Geocode the master table from available responses and request the pending addresses.

    Send the latest files under ``<target>/requests`` to a batch geocoder, put its results in the
    ``--responses`` directory, and rerun. ``--sent`` is a directory of additional request files.
    ``--earlier`` is a previously geocoded Parquet table whose addresses are not requested again.
    """
    make_folder(spark, f"{target}/requests")
    return geocode_by_exchange(
        read_table(spark, master),
        read_requests(spark, [f"{target}/requests", *filter(None, [sent])]),
        read_response_lines(spark, responses),
        _read_centroids(spark, county_gazetteer, zcta_gazetteer),
        target,
        read_table(spark, earlier) if earlier else None,
    )


def load_snapshots(spark: SparkSession, actions: str, target: str) -> DataFrame:
    """Load a batch of raw actions, overwriting each fiscal year that has a newer snapshot."""
    master = loads.YearlyMaster(spark, target)
    master.apply_load(_read_input(spark, actions, "contract_actions"))
    return master.read()


def merge_load(spark: SparkSession, actions: str, target: str) -> DataFrame:
    """Upsert a batch of raw actions into the master table by transaction key."""
    master = loads.KeyedMaster(spark, target)
    master.apply_load(
        clean_transactions(_read_input(spark, actions, "contract_actions"))
    )
    return master.read()


def update_totals(
    spark: SparkSession, actions: str, data_dir: str, target: str
) -> DataFrame:
    """Load a batch of raw actions, then refresh the geocoded table and the district totals."""
    inputs = Inputs(spark, data_dir)
    actions_df = _read_input(spark, actions, "contract_actions")
    return run_update(
        actions_df, inputs.address_points, inputs.centroids, inputs.districts, target
    )


def update_summaries(
    spark: SparkSession, actions: str, data_dir: str, target: str
) -> None:
    """Apply a batch of raw actions to the summaries and append the changes to their change feed."""
    inputs = Inputs(spark, data_dir)
    actions_df = _read_input(spark, actions, "contract_actions")
    feed = SummaryFeed(spark, target)
    feed.apply_load(
        actions_df, inputs.address_points, inputs.centroids, inputs.districts
    )


def expire(
    spark: SparkSession,
    table: str,
    report: str,
    keep: int = 1,
    held: Sequence[int] = (),
) -> None:
    """Expire old table versions and write a CSV of the directories that are no longer needed."""
    log.info(
        "wrote %s",
        write_csv(expire_versions(spark, table, keep, held).coalesce(1), report),
    )


def fetch_map(
    spark: SparkSession,
    layers: str,
    target: str,
    window: Sequence[float] = (),
    windows: str | None = None,
) -> None:
    """Save the features of the map-window-features layers visible in one or more map windows.

    Pass ``--window WEST SOUTH EAST NORTH``, or a Parquet table with ``min_x, min_y, max_x, max_y``.
    """
    if len(window) != (0 if windows else len(Window._fields)):
        raise ValueError("give either --window with four numbers or --windows")
    viewport = read_table(spark, windows) if windows else Window(*window)
    log.info("wrote %s", write_version(MapStore(spark, layers).fetch(viewport), target))


def watch_archives(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> None:
    """Watch a download directory and ingest each new archive once."""
    options = {"interval": interval, "keep_versions": keep_versions}
    archive_ingest.ingest_archives(
        spark, source, target, checkpoint, **options
    ).awaitTermination()


def watch_addresses(
    spark: SparkSession,
    source: str,
    address_points: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream actions from a directory and geocode each address on its first occurrence."""
    actions_df = read_input_stream(spark, source, "contract_actions")
    points_df = _read_input(spark, address_points, "address_points")
    query = new_addresses.geocode_new_addresses(
        actions_df, points_df, target, checkpoint, interval
    )
    query.awaitTermination()


def watch_district_totals(
    spark: SparkSession,
    source: str,
    data_dir: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update district totals from streaming actions, using the data directory's locations."""
    actions_df = read_input_stream(spark, source, "contract_actions")
    locations_df = Inputs(spark, data_dir).placed_locations()
    query = district_totals.maintain_district_totals(
        actions_df, locations_df, target, checkpoint, interval
    )
    query.awaitTermination()


def watch_geocoder(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream geocoder responses from a directory and report the run's progress."""
    responses_df = read_input_stream(spark, source, "geocoder_responses")
    geocoder_progress.monitor_geocoder(
        responses_df, target, checkpoint, interval
    ).awaitTermination()


JOBS = (
    plan_downloads,
    report_archives,
    quarantine_records,
    build_master,
    load_snapshots,
    merge_load,
    geocode_file,
    request_geocodes,
    geocode_master,
    exchange_geocodes,
    update_totals,
    update_summaries,
    expire,
    build_district_layer,
    fetch_map,
    end_to_end.summarize_archives,
    watch_archives,
    watch_addresses,
    watch_district_totals,
    watch_geocoder,
)
QUERIES = tuple(
    function
    for module in (transactions, geocoding, geography, spending, maps, procurement)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, with a subcommand per job and, under ``query``, per named query."""
    parser = argparse.ArgumentParser(prog="geospend", allow_abbrev=False)
    parser.add_argument(
        "--conf", action="append", metavar="NAME=VALUE", help="a Spark setting"
    )
    job_subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_command(job_subparsers, job)
    query_parser = job_subparsers.add_parser(
        "query", help="Run a named query over a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for function in QUERIES:
        command = _add_command(query_subparsers, function)
        command.add_argument(
            "--save", help="store the rows as a table instead of showing some"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("geospend").setLevel(logging.INFO)
    settings = dict(pair.split("=", 1) for pair in options.pop("conf") or ())
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        result = function(spark, **options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"geospend: {error}") from error
    if save_path:
        log.info("wrote %s", write_version(result, save_path))
    elif function in QUERIES:
        result.show()


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
        )
    return command


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Return argparse options for a parameter of type ``T``, ``T | None`` or ``Sequence[T]``."""
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    options = {
        "type": {date: date.fromisoformat, datetime: _instant}.get(arg_type, arg_type)
    }
    if typing.get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        return options | {"required": True}
    help_text = "default: %(default)s" if parameter.default else None
    return options | {"default": parameter.default, "help": help_text}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_centroids(
    spark: SparkSession, county_gazetteer: str, zcta_gazetteer: str
) -> DataFrame:
    return gazetteer_centroids(
        read_county_gazetteer(spark, county_gazetteer),
        read_zcta_gazetteer(spark, zcta_gazetteer),
    )


def _read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return read_table(spark, path, INPUT_SCHEMAS[table_name])
