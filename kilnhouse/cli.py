"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kilnhouse.catalog import discover_queries
from kilnhouse.functions.dates import utc_now
from kilnhouse.identity.erasure import erase_inactive_customers
from kilnhouse.identity.repair import repair_warehouse
from kilnhouse.models.nightly import score_new_orders, train_models
from kilnhouse.operators.upsert import OnMatch
from kilnhouse.plans import jobs
from kilnhouse.plans.load_log import LoadLog
from kilnhouse.plans.summary import IncrementResult
from kilnhouse.plans.warehouse import Warehouse
from kilnhouse.quality.stored import StoredAudits
from kilnhouse.session import build_session, get_scratch_root
from kilnhouse.sources.extracts import SOURCES, Source
from kilnhouse.streaming.staging import OrderCustomerJoinJob, StagingJob
from kilnhouse.streaming.totals import DailyRevenueJob, OrderProgressJob
from kilnhouse.streaming.warehouse import CustomerReportJob, WarehouseJob

STREAMS = {
    job.name: job
    for job in (
        StagingJob,
        OrderCustomerJoinJob,
        WarehouseJob,
        CustomerReportJob,
        DailyRevenueJob,
        OrderProgressJob,
    )
}


def run_stream(
    spark: SparkSession, job: str, input_dir: str, output_dir: str, interval: str | None
) -> None:
    """Run a streaming job on the feeds in the input directory, resuming from its checkpoint."""
    STREAMS[job](spark, input_dir, output_dir).start(
        interval=interval
    ).awaitTermination()


def run_query(
    spark: SparkSession,
    query: str,
    input_dir: str,
    stored_dir: str | None,
    settings: list[str],
    save_to: str | None,
) -> None:
    """Run a named query against the input warehouse or a stored one, then show the first rows or write the result."""
    function = discover_queries()[query]
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(function).parameters.items())[2:]
    }
    options = {}
    if stored_dir:
        input_dir = Warehouse(spark, stored_dir, seed_dir=input_dir).as_input()
        if "watermark" in defaults:
            options["watermark"] = LoadLog(spark, stored_dir).watermark()
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise SystemExit(
                f"{query} has no setting {name}; it has: {', '.join(defaults) or 'none'}"
            )
        options[name] = _parse_setting(defaults[name], text)
    _show_or_write(function(spark, input_dir, **options), save_to)


def run_audit(
    spark: SparkSession,
    audit: str,
    input_dir: str,
    output_dir: str,
    save_to: str | None,
) -> None:
    """Run a read-only audit of the stored warehouse, customer report and load log."""
    _show_or_write(
        getattr(StoredAudits(spark, input_dir, output_dir), audit)(), save_to
    )


def list_queries() -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:33}{_docstring_summary(query)}")


COMMANDS = {
    "full": jobs.full_run,
    "nightly": jobs.nightly_run,
    "first-load": jobs.first_load,
    "load": jobs.load_warehouse,
    "load-files": jobs.load_text_files,
    "build-report": jobs.build_report,
    "update-report": jobs.update_report,
    "backfill": jobs.backfill_report,
    "export": jobs.export_orders,
    "repair": repair_warehouse,
    "erase": erase_inactive_customers,
    "history": jobs.extend_customer_history,
    "train": train_models,
    "score": score_new_orders,
    "audit": run_audit,
    "stream": run_stream,
    "query": run_query,
    "queries": list_queries,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `COMMANDS`, deriving arguments from its signature."""
    argument_specs = {
        "input_dir": (
            "--input",
            {"required": True, "help": "folder of the input tables"},
        ),
        "output_dir": (
            "--output",
            {"required": True, "help": "folder in which the jobs keep their tables"},
        ),
        "stored_dir": (
            "--output",
            {"help": "folder whose stored warehouse and watermark replace the input's"},
        ),
        "model_dir": (
            "--models",
            {"required": True, "help": "folder in which the models are kept"},
        ),
        "sources": (
            "--sources",
            {
                "type": _parse_sources,
                "default": SOURCES,
                "help": "such as src1,ext; default: all",
            },
        ),
        "run_time": (
            "--run-time",
            {
                "type": _parse_run_time,
                "default": utc_now(),
                "help": "ISO time in UTC; default: now",
            },
        ),
        "on_match": (
            "--changed-only",
            {
                "action": "store_const",
                "const": OnMatch.IF_CHANGED,
                "default": OnMatch.OVERWRITE,
                "help": "stamp only the rows whose values change",
            },
        ),
        "strict": (
            "--strict",
            {
                "action": "store_true",
                "help": "fail if a key arrives with conflicting values",
            },
        ),
        "cutoff": (
            "--cutoff",
            {
                "required": True,
                "type": _parse_run_time,
                "help": "ISO time, such as 2024-01-01",
            },
        ),
        "first_period": (
            "--first",
            {"required": True, "help": "first month, such as 2024-09"},
        ),
        "last_period": ("--last", {"required": True, "help": "last month, included"}),
        "job": ("--job", {"required": True, "choices": STREAMS}),
        "interval": (
            "--interval",
            {"help": "such as '5 minutes'; default: stop when caught up"},
        ),
        "query": (
            "--name",
            {"required": True, "choices": discover_queries(), "metavar": "NAME"},
        ),
        "audit": ("--name", {"choices": StoredAudits.NAMES, "default": "summary"}),
        "settings": (
            "--set",
            {
                "nargs": "+",
                "default": [],
                "help": "such as cutoff=2024-07-01, or keep_in=FOLDER to keep a model",
            },
        ),
        "save_to": ("--save-to", {"help": "new folder for the result as Parquet"}),
    }
    parser = argparse.ArgumentParser(
        prog="kilnhouse", description="Order warehouse and customer report jobs."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, function in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name,
            help=_docstring_summary(function),
            description=_docstring_summary(function),
        )
        subcommand.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters:
            if parameter != "spark":
                flag, options = argument_specs[parameter]
                subcommand.add_argument(flag, dest=parameter, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kilnhouse").setLevel(logging.INFO)
    if "spark" in inspect.signature(function).parameters:
        options["spark"] = build_session()
        logging.getLogger(__name__).info(
            "scratch space: %s", get_scratch_root(options["spark"])
        )
    if isinstance(result := function(**options), IncrementResult):
        result.by_sink(options["spark"]).show()


def _show_or_write(df: DataFrame, save_to: str | None) -> None:
    if save_to:
        df.write.parquet(save_to)
    else:
        df.show(50, truncate=40)


def _parse_setting(default: object, text: str) -> object:
    """Parse a setting from text, using the type of its default value."""
    if isinstance(default, tuple):
        return tuple(_parse_setting(default[0], part) for part in text.split(","))
    return {
        datetime: _parse_run_time,
        date: date.fromisoformat,
        int: int,
        float: float,
    }.get(type(default), str)(text)


def _parse_sources(text: str) -> list[Source]:
    sources_by_name = {source.name: source for source in SOURCES}
    if unknown := set(text.split(",")).difference(sources_by_name):
        raise argparse.ArgumentTypeError(
            f"{', '.join(sorted(unknown))} is not among {', '.join(sources_by_name)}"
        )
    return [sources_by_name[name] for name in text.split(",")]


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_run_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
