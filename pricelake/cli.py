"""Command-line interface: ``python -m pricelake <command>``. Commands print counts as JSON."""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake import queries
from pricelake.functions.times import to_naive_utc
from pricelake.operators.tickers import BAR_SOURCE
from pricelake.plans import (
    archives,
    collect,
    cycle,
    database_sync,
    export,
    maintenance,
    repairs,
)
from pricelake.session import build_session, create_local_session
from pricelake.sources.database import Database
from pricelake.sources.day_table import DayTable, price_store
from pricelake.sources.files import safe_overwrite_writer
from pricelake.sources.json_files import JsonFormat
from pricelake.sources.tables import Tables
from pricelake.streaming import alerts, all_sources, collectors, prices
from pricelake.streaming.job import StreamJob


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _time(text: str) -> datetime:
    return to_naive_utc(
        datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    )


_OPTIONS = {
    "--tables": {"help": "folder that holds <name>.parquet for each input table"},
    "--table": {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=PATH",
        "help": "read one table from somewhere else",
    },
    "--store": {"required": True, "help": "folder of the price store"},
    "--history": {
        "help": "price table that supplies the days not yet written to the store"
    },
    "--audit": {"required": True, "help": "folder for rejects and counts"},
    "--out": {"required": True, "help": "folder to write to"},
    "--as-of": {
        "required": True,
        "type": _time,
        "help": "ISO time of the run in UTC, or 'now'",
    },
    "--source": {
        "default": BAR_SOURCE,
        "help": "data source that means 'priced from bars'",
    },
    "--responses": {"help": "response archive to read in place of the payloads table"},
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "default: all days",
    },
    "--landing": {"required": True, "help": "folder in which new files arrive"},
    "--since": {"type": _time, "help": "skip files last changed before this time"},
    "--export": {
        "required": True,
        "type": _pair,
        "action": "append",
        "metavar": "DATE=PATH",
        "help": "an old price export and its date",
    },
    "--arrays": {
        "action": "store_true",
        "help": "JSON files hold one array each, not lines",
    },
    "--database-names": {
        "action": "store_true",
        "help": "JSON fields are spelt like SecurityID",
    },
    "--collector": {"required": True, "choices": collect.PRECEDENCE},
    "--url": {
        "required": True,
        "help": "JDBC URL; PRICELAKE_USER and PRICELAKE_PASSWORD log in",
    },
    "--lateness": {
        "help": "close windows older than this, such as '7 days'; default: never"
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: catch up"
    },
}
_INPUT_OPTIONS = ("--tables", "--table")
_STORE_OPTIONS = ("--store", "--history")
_LAYOUT_OPTIONS = ("--arrays", "--database-names")
_COLLECT_OPTIONS = (*_INPUT_OPTIONS, *_STORE_OPTIONS, "--audit")


class Context:
    """The Spark session and parsed options for a command."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @property
    def tables(self) -> Tables:
        """The input tables, with strict schema validation."""
        overrides = dict(self.options.table)
        if getattr(self.options, "responses", None):
            archive = archives.response_archive(self.spark, self.options.responses)
            overrides["payloads"] = archives.to_payloads(archive.read())
        return Tables(self.spark, self.options.tables, strict=True, **overrides)

    @property
    def store(self) -> DayTable:
        """The price store."""
        if not self.options.store:
            raise SystemExit("this job needs --store")
        path = self.options.history
        history = (
            Tables(self.spark, strict=True, security_prices=path).prices
            if path
            else None
        )
        return price_store(self.spark, self.options.store, history)

    @property
    def layout(self) -> JsonFormat:
        """The format of the JSON files to read or write."""
        return JsonFormat(self.options.arrays, self.options.database_names)

    @property
    def lateness(self) -> str | None:
        """The watermark delay for late rows in windowed streams."""
        return self.options.lateness

    @property
    def database(self) -> Database:
        """The SQL database. Credentials come from environment variables, never CLI arguments."""
        env_vars = {"user": "PRICELAKE_USER", "password": "PRICELAKE_PASSWORD"}
        credentials = {
            key: os.environ[var] for key, var in env_vars.items() if var in os.environ
        }
        return Database(self.spark, self.options.url, credentials)


def load(run: Context) -> dict:
    """Copy the price table into the store."""
    return {"days": maintenance.load_prices(run.tables, run.store).count()}


def collect_tickers(run: Context) -> dict:
    """Collect prices for the configured securities from one run's bars."""
    opts = run.options
    return asdict(
        collect.collect_tickers(
            run.tables, run.store, opts.audit, opts.as_of, opts.source
        )
    )


def collect_documents(run: Context) -> dict:
    """Extract prices from one run's responses."""
    opts = run.options
    return asdict(
        collect.collect_documents(run.tables, run.store, opts.audit, opts.as_of)
    )


def backfill_tickers(run: Context) -> dict:
    """Backfill prices from all saved ticker runs."""
    opts = run.options
    return asdict(
        collect.backfill_tickers(run.tables, run.store, opts.audit, opts.source)
    )


def backfill_documents(run: Context) -> dict:
    """Reprocess all saved responses."""
    return asdict(collect.backfill_documents(run.tables, run.store, run.options.audit))


def export_snapshot(run: Context) -> dict:
    """Publish the six JSON datasets."""
    tables = run.tables.replacing(security_prices=run.store.read())
    return export.export_snapshot(
        tables, run.options.out, run.options.as_of, run.layout
    )


def whole_cycle(run: Context) -> dict:
    """Run both collectors and then the export."""
    opts = run.options
    report = cycle.collect_and_export(
        run.tables, run.store, opts.audit, opts.out, opts.as_of, opts.source, run.layout
    )
    return asdict(report)


def upsert(run: Context) -> dict:
    """Upsert price observations into the store."""
    reasons = maintenance.apply_observations(
        run.tables.observations, run.store, run.options.audit
    )
    return {"rejected": reasons}


def quarantine(run: Context) -> dict:
    """Split price observations into accepted and rejected rows."""
    return {
        "rejected": maintenance.quarantine_observations(
            run.tables, run.options.audit
        ).report()
    }


def compact(run: Context) -> dict:
    """Downsample daily partitions of the store to each security's high, low and last rows."""
    return {"rows_removed": maintenance.compact_store(run.store, run.options.day)}


def fill_gaps(run: Context) -> dict:
    """Fill missing daily prices from the closing bars saved by ticker runs."""
    opts = run.options
    return {
        "filled": repairs.fill_gaps(
            run.tables, run.store, opts.as_of.date(), opts.source
        ).count()
    }


def consolidate(run: Context) -> dict:
    """Copy the stored tables to a new directory, with one canonical id per instrument."""
    opts = run.options
    return {
        "prices": repairs.consolidate(run.tables, opts.out, opts.as_of.date()).count()
    }


def replay(run: Context) -> dict:
    """Rebuild the store to match the result of applying each collection run in order."""
    return {"rows": maintenance.rebuild_from_runs(run.tables.observations, run.store)}


def restore(run: Context) -> dict:
    """Rebuild the store from overlapping JSON exports."""
    exports = {date.fromisoformat(day): path for day, path in run.options.export}
    return {"rows": archives.restore_prices(exports, run.store, run.layout).count()}


def load_responses(run: Context) -> dict:
    """Load raw responses from a landing directory into the response archive."""
    opts = run.options
    archive = archives.response_archive(run.spark, opts.out)
    return {
        "rejected": archives.load_responses(
            opts.landing, archive, opts.audit, opts.since
        ).report()
    }


def archive_bars(run: Context) -> dict:
    """Merge saved bars into the bar archive."""
    archive = archives.bar_archive(run.spark, run.options.out)
    return {"rows_written": archives.archive_bars(run.tables.bars, archive)}


def pull_database(run: Context) -> dict:
    """Copy the five stored tables from the SQL database."""
    return {
        "prices": database_sync.pull_tables(
            run.database, run.options.out
        ).prices.count()
    }


def push_run(run: Context) -> dict:
    """Merge a completed collector run's accepted rows and cleanup into the SQL database."""
    opts = run.options
    return database_sync.push_run(opts.audit, opts.collector, opts.as_of, run.database)


def push_backlog(run: Context) -> dict:
    """Merge price observations and their cleanup into the SQL database."""
    return database_sync.push_observations(run.tables.observations, None, run.database)


_STREAM_JOB_FACTORIES: dict[str, Callable[[Context, str], StreamJob]] = {
    "prices": lambda run, out_dir: prices.CollectPrices(run.store, out_dir),
    "latest": lambda run, out_dir: prices.LatestPrices(run.store.read(), out_dir),
    "high-low-last": lambda run, out_dir: prices.HighLowLast(
        run.spark, out_dir, run.lateness
    ),
    "documents": lambda run, out_dir: collectors.DocumentPrices(run.tables, out_dir),
    "tickers": lambda run, out_dir: collectors.TickerPrices(
        run.tables, run.store, out_dir, run.options.source
    ),
    "all": lambda run, out_dir: all_sources.AllSources(
        run.tables, run.store, out_dir, run.options.source
    ),
    "jumps": lambda run, out_dir: alerts.JumpAlerts(run.spark, out_dir),
    "silences": lambda run, out_dir: alerts.SilenceAlerts(run.spark, out_dir),
    "health": lambda run, out_dir: alerts.SourceHealth(
        run.tables.feeds, out_dir, run.lateness
    ),
}


def stream(run: Context) -> dict:
    """Start or resume a streaming job that reads Parquet files from a landing directory."""
    opts = run.options
    job = _STREAM_JOB_FACTORIES[opts.job](run, opts.out)
    job.start(opts.landing, opts.every).awaitTermination()
    return {"batches": job.batches_applied}


def query(run: Context) -> dict:
    """Run a query and write its result as Parquet to <out>/<name>."""
    opts = run.options
    query_fn = discover_queries()[opts.name]
    path = f"{opts.out}/{opts.name}"
    time_options = {"as_of": opts.as_of, "cutoff": opts.cutoff}
    query_params = inspect.signature(query_fn).parameters
    kwargs = {
        name: value
        for name, value in time_options.items()
        if value and name in query_params
    }
    safe_overwrite_writer(query_fn(run.spark, opts.tables, **kwargs), path).save()
    return {"rows": run.spark.read.parquet(path).count()}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``pricelake.queries`` functions taking ``(spark, folder, ...)``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]:
                registry[name] = function
    return registry


_COMMANDS = {
    "load": (load, *_INPUT_OPTIONS, *_STORE_OPTIONS),
    "collect-tickers": (collect_tickers, *_COLLECT_OPTIONS, "--as-of", "--source"),
    "collect-documents": (
        collect_documents,
        *_COLLECT_OPTIONS,
        "--as-of",
        "--responses",
    ),
    "backfill-tickers": (backfill_tickers, *_COLLECT_OPTIONS, "--source"),
    "backfill-documents": (backfill_documents, *_COLLECT_OPTIONS, "--responses"),
    "export": (
        export_snapshot,
        *_INPUT_OPTIONS,
        *_STORE_OPTIONS,
        *_LAYOUT_OPTIONS,
        "--out",
        "--as-of",
    ),
    "cycle": (
        whole_cycle,
        *_COLLECT_OPTIONS,
        *_LAYOUT_OPTIONS,
        "--out",
        "--as-of",
        "--source",
        "--responses",
    ),
    "upsert": (upsert, *_COLLECT_OPTIONS),
    "quarantine": (quarantine, *_INPUT_OPTIONS, "--audit"),
    "compact": (compact, *_STORE_OPTIONS, "--day"),
    "fill-gaps": (fill_gaps, *_INPUT_OPTIONS, *_STORE_OPTIONS, "--as-of", "--source"),
    "consolidate": (consolidate, *_INPUT_OPTIONS, "--out", "--as-of"),
    "replay": (replay, *_INPUT_OPTIONS, *_STORE_OPTIONS),
    "restore": (restore, *_STORE_OPTIONS, *_LAYOUT_OPTIONS, "--export"),
    "load-responses": (load_responses, "--landing", "--out", "--audit", "--since"),
    "archive-bars": (archive_bars, *_INPUT_OPTIONS, "--out"),
    "pull-database": (pull_database, "--url", "--out"),
    "push-run": (push_run, "--url", "--audit", "--collector", "--as-of"),
    "push-backlog": (push_backlog, *_INPUT_OPTIONS, "--url"),
    "stream": (
        stream,
        *_INPUT_OPTIONS,
        "--history",
        "--landing",
        "--out",
        "--every",
        "--lateness",
    ),
    "query": (query, "--out"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="pricelake", description="Securities prices on Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="tune the session for one machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    stream_parser = subparsers.choices["stream"]
    query_parser = subparsers.choices["query"]
    stream_parser.add_argument("job", choices=_STREAM_JOB_FACTORIES)
    stream_parser.add_argument(
        "--store", help="price store, for prices, latest, tickers and all"
    )
    stream_parser.add_argument("--source", **_OPTIONS["--source"])
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument("--tables", required=True, **_OPTIONS["--tables"])
    query_parser.add_argument(
        "--as-of", type=_time, default="now", help="ISO time; default: now"
    )
    query_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day a model is tested on"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command. Source failures are counted and never fail the command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricelake").setLevel(logging.INFO)
    spark = create_local_session() if options.local else build_session()
    print(json.dumps(options.function(Context(spark, options))))
