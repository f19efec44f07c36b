"""Validate retail deliveries, load them into a star schema and report on them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.analytics.adhoc import register_sql_views
from tillhouse.analytics.dashboards import evaluate_dashboards
from tillhouse.analytics.filters import NO_FILTERS, Filters
from tillhouse.analytics.models import analytics_models_publish, read_published_models
from tillhouse.catalog import QUERIES
from tillhouse.clock import now
from tillhouse.functions.times import GRAINS
from tillhouse.plans import review as reviews
from tillhouse.plans.gate import QualityGate
from tillhouse.plans.halts import BatchHalted, raise_on_halt
from tillhouse.plans.load import Loader
from tillhouse.plans.upkeep import TARGET_FILE_BYTES, compact_facts
from tillhouse.quality.impact import compare_settings
from tillhouse.session import build_session
from tillhouse.settings.files import STANDARD_CONTRACTS, STANDARD_RULES, load_settings
from tillhouse.settings.model import Settings, resolve_entities
from tillhouse.sources.files import SharedPath
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.objects import RAW_BUCKET
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import Pace

log = logging.getLogger(__name__)

EXIT_HALTED = 1

_PARAMETER_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    bool: json.loads,
    int: int,
    str: str,
}


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _build_filters(options: argparse.Namespace) -> Filters:
    chosen = {field.name: getattr(options, field.name) for field in fields(Filters)}
    return Filters(**{name: value for name, value in chosen.items() if value})


def _resolve_settings(options: argparse.Namespace) -> Settings:
    """The settings files, with any limits that the command line overrides."""
    settings = load_settings(options.rules, options.contracts)
    limits = {
        name: getattr(options, name, None)
        for name in ("max_quarantine_pct", "max_rejected_pct")
    }
    given = {name: limit for name, limit in limits.items() if limit is not None}
    return replace(settings, policy=replace(settings.policy, **given))


def gate(options: argparse.Namespace) -> int:
    """Test the new or changed complete batches in INBOX against the rules, and publish the clean rows under ROOT."""
    spark = build_session()
    settings = _resolve_settings(options)
    inbox = LandingZone(
        SharedPath(spark, options.inbox), resolve_entities(settings.contracts)
    )
    modes = {
        "all_or_nothing": options.all_or_nothing,
        "with_profiles": options.profiles,
    }
    keeper = QualityGate(
        settings.rules, Warehouse(spark, options.root), settings.policy, **modes
    )
    files = keeper.run(inbox, only_complete=not options.everything).where(
        "action != 'skipped'"
    )
    shown = (
        "batch_ts",
        "entity",
        "total_rows",
        "quarantined_rows",
        "halt_cause",
        "overall_status",
        "uploaded",
    )
    _output_result(
        files.select(*shown, "action").orderBy("batch_ts", "entity"), options
    )
    try:
        raise_on_halt(files)
    except BatchHalted as failure:
        log.error("halted: %s", failure)
        return EXIT_HALTED
    return 0


def load(options: argparse.Namespace) -> int:
    """Load the complete batches that wait under ROOT into its warehouse, oldest first."""
    warehouse = Warehouse.open(build_session(), options.root, options.seed)
    settings = _resolve_settings(options)
    waiting = LandingZone(
        warehouse.root / RAW_BUCKET, resolve_entities(settings.contracts)
    )
    loader = Loader(waiting, settings.contracts, warehouse, policy=settings.policy)
    files = loader.load_backlog(options.batches_per_pass)
    _output_result(files.orderBy("batch_ts", "entity"), options)
    return 0 if files.where("status = 'halted'").isEmpty() else EXIT_HALTED


def impact(options: argparse.Namespace) -> None:
    """Show which rows and files in INBOX proposed settings would judge differently."""
    spark = build_session()
    proposed = load_settings(
        options.new_rules or options.rules, options.new_contracts or options.contracts
    )
    inbox = LandingZone(
        SharedPath(spark, options.inbox), resolve_entities(proposed.contracts)
    )
    changes = compare_settings(
        spark,
        inbox.extract(inbox.arrivals()).feeds,
        _resolve_settings(options),
        proposed,
    )
    _output_result(changes.orderBy("stage", "batch_ts", "entity"), options)


def review(options: argparse.Namespace) -> None:
    """Close pending rejected rows of the warehouse under ROOT, by their ids or by the rules that they broke."""
    warehouse = Warehouse.open(build_session(), options.root, options.seed)
    decision = reviews.Decision(
        options.resolution, options.ids, options.any_rule, options.only_rules
    )
    _output_result(
        reviews.review(warehouse, [decision], options.by, now(), options.stage), options
    )


def replay(options: argparse.Namespace) -> None:
    """Recover the rejected sales whose customer and product the warehouse under ROOT knows by now."""
    outcomes = reviews.replay_rejected_sales(
        Warehouse.open(build_session(), options.root, options.seed)
    )
    _output_result(outcomes.groupBy("outcome").count().orderBy("outcome"), options)


def compact(options: argparse.Namespace) -> None:
    """Fold the facts under ROOT into few files by month, and print the folders that are no longer needed."""
    warehouse = Warehouse.open(build_session(), options.root, options.seed)
    for folder in compact_facts(warehouse, options.file_mb << 20, options.keep_states):
        print(folder)


def publish(options: argparse.Namespace) -> None:
    """Compute the analytics models from the warehouse under ROOT and store them there."""
    warehouse = Warehouse.open(build_session(), options.root, options.seed)
    _output_result(
        analytics_models_publish(
            warehouse.spark, warehouse, options.root, options.as_of
        ),
        options,
    )


def dashboards(options: argparse.Namespace) -> None:
    """Answer every dashboard card from the models published under ROOT."""
    _output_result(
        evaluate_dashboards(
            read_published_models(build_session(), options.root),
            _build_filters(options),
        ),
        options,
    )


def sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query on the tables and models of the warehouse under ROOT."""
    warehouse = Warehouse.open(build_session(), options.root, options.seed)
    register_sql_views(warehouse, options.as_of)
    _output_result(warehouse.spark.sql(options.query), options)


def _parse_parameter(query: Callable, assignment: str) -> tuple[str, object]:
    """``NAME=VALUE``, with the value read like the default of the query's parameter of that name."""
    name, _, value = assignment.partition("=")
    defaults = {
        parameter.name: parameter.default
        for parameter in inspect.signature(query).parameters.values()
    }
    read = _PARAMETER_PARSERS.get(type(defaults.get(name)))
    if read is None:
        raise SystemExit(
            f"{query.__name__} has no parameter {name} that --set can give"
        )
    return name, read(value)


def run(options: argparse.Namespace) -> None:
    """Run one report, job or stream on the Parquet tables in SOURCE."""
    query = QUERIES[options.name]
    filters = _build_filters(options)
    accepted = inspect.signature(query).parameters
    offered = {
        "out_dir": options.out_dir,
        "as_of": options.as_of,
        "checked_at": now(),
        "pace": Pace(options.files_per_batch, options.interval),
    }
    if filters != NO_FILTERS:
        if not accepted.keys() & {"filters", "selections"}:
            raise SystemExit(f"{options.name} takes no filters")
        offered |= {"filters": filters, "selections": {"chosen": filters}}
    arguments = {name: value for name, value in offered.items() if name in accepted}
    arguments.update(_parse_parameter(query, assignment) for assignment in options.set)
    _output_result(query(build_session(), options.source, **arguments), options)


def names(options: argparse.Namespace) -> None:
    """List what `run` can run."""
    for name, query in QUERIES.items():
        print(f"{name:<35} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    shown, dated, stored, filtered, judged = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    judged.add_argument("--rules", type=Path, default=STANDARD_RULES, metavar="TOML")
    judged.add_argument(
        "--contracts", type=Path, default=STANDARD_CONTRACTS, metavar="TOML"
    )
    shown.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    shown.add_argument(
        "--rows", type=int, default=50, help="otherwise print this many rows"
    )
    dated.add_argument(
        "--as-of", type=date.fromisoformat, default=now().date(), help="default: today"
    )
    stored.add_argument("root", metavar="ROOT")
    stored.add_argument(
        "--seed",
        metavar="FOLDER",
        help="Parquet tables for a new warehouse to start from",
    )
    filtered.add_argument("--date-from", type=date.fromisoformat)
    filtered.add_argument("--date-to", type=date.fromisoformat)
    filtered.add_argument("--grain", choices=GRAINS)
    for choice in ("--categories", "--states", "--segments", "--payment-methods"):
        filtered.add_argument(choice, nargs="+", metavar="VALUE")

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    gating = add(gate, judged, shown)
    gating.add_argument("inbox", metavar="INBOX")
    gating.add_argument("root", metavar="ROOT")
    gating.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="publish only batches without a bad row",
    )
    gating.add_argument(
        "--everything", action="store_true", help="also take incomplete batches"
    )
    gating.add_argument(
        "--no-profiles",
        dest="profiles",
        action="store_false",
        help="leave out the column profiles",
    )
    gating.add_argument("--max-quarantine-pct", type=Decimal, metavar="PCT")

    loading = add(load, stored, judged, shown)
    loading.add_argument(
        "--batches-per-pass", type=int, metavar="N", help="default: all that wait"
    )
    loading.add_argument("--max-rejected-pct", type=Decimal, metavar="PCT")

    trying = add(impact, judged, shown)
    trying.add_argument("inbox", metavar="INBOX")
    for proposal in ("--new-rules", "--new-contracts"):
        trying.add_argument(proposal, type=Path, metavar="TOML")

    reviewing = add(review, stored, shown)
    reviewing.add_argument("resolution", choices=reviews.RESOLUTIONS)
    reviewing.add_argument("--by", required=True, metavar="NAME")
    reviewing.add_argument(
        "--stage", choices=("quarantine", "pre_load"), default="quarantine"
    )
    reviewing.add_argument(
        "--ids", type=int, nargs="+", default=(), metavar="REJECTION_ID"
    )
    reviewing.add_argument(
        "--any-rule", metavar="REGEX", help="rows that broke such a rule"
    )
    reviewing.add_argument(
        "--only-rules", metavar="REGEX", help="rows that broke no other rules"
    )

    add(replay, stored, shown)
    compacting = add(compact, stored)
    compacting.add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20, metavar="MB"
    )
    compacting.add_argument(
        "--keep-states",
        type=int,
        default=1,
        metavar="N",
        help="earlier states to keep readable",
    )

    add(publish, stored, dated, shown)
    add(dashboards, filtered, shown).add_argument("root", metavar="ROOT")
    add(sql, stored, dated, shown).add_argument("query", metavar="QUERY")

    running = add(run, dated, filtered, shown)
    running.add_argument("name", choices=QUERIES, metavar="NAME")
    running.add_argument("source", metavar="SOURCE")
    running.add_argument(
        "--out-dir", metavar="FOLDER", help="where a job or stream keeps what it writes"
    )
    running.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter",
    )
    running.add_argument("--files-per-batch", type=int, metavar="N", help="for streams")
    running.add_argument("--interval", help="keep a stream running, such as '1 minute'")

    add(names)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if the gate or the load halted a batch."""
    options = _build_parser().parse_args(arguments)
    return options.command(options) or 0
