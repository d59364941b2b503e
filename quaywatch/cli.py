"""Run the daily batch, a single job or a fault drill from the command line."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, time, timezone
from functools import partial

from pyspark.sql import DataFrame

from quaywatch.models.training import NoTrainingRows
from quaywatch.plans.daily_batch import STEPS, BatchOptions, DailyBatch, RunSuperseded
from quaywatch.plans.faults import SCENARIOS, corrupt_loaded_shipments
from quaywatch.plans.ingest import GateFailed
from quaywatch.plans.loads import restore_shipments
from quaywatch.plans.quality import check_quality
from quaywatch.plans.star import BuildFailed
from quaywatch.registry import all_jobs
from quaywatch.session import build_session
from quaywatch.sources.synthetic import SNAPSHOT_DAYS, Catalog, write_sample_inputs
from quaywatch.sources.tables import TableNotReady
from quaywatch.sources.warehouse import Warehouse
from quaywatch.sources.webhook import post_text

log = logging.getLogger("quaywatch")

WEBHOOK_ENV_VAR = "QUAYWATCH_WEBHOOK_URL"
DAILY_RUN_TIME = time(6)
MAX_DISPLAY_ROWS = 40

# The settings of the fault operators that can be given as options.
FAULT_OPTIONS = {
    "column": str,
    "fraction": float,
    "count": int,
    "value": str,
    "kind": str,
}


def _utc(text: str) -> datetime:
    """An ISO time as a naive UTC time. One without an offset is taken to be UTC already."""
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def _get_provided_options(
    function: Callable, args: Namespace, names: Sequence[str]
) -> dict:
    accepted = inspect.signature(function).parameters
    given = {name: getattr(args, name, None) for name in names if name in accepted}
    return {name: value for name, value in given.items() if value is not None}


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.out_dir)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_or_save(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def generate(args: Namespace) -> None:
    """Write a sample extract and sample stock counts."""
    catalog = Catalog(parts=args.parts)
    as_of = args.run_ts.date()
    write_sample_inputs(
        build_session(), args.data_dir, args.shipments, as_of, catalog, args.days
    )


def daily(args: Namespace) -> None:
    """Run the daily batch, or finish a run that was stopped."""
    url = os.environ.get(WEBHOOK_ENV_VAR)
    options = BatchOptions(
        not args.keep_going, send=partial(post_text, url) if url else None
    )
    batch = DailyBatch(_open_warehouse(args), args.data_dir, args.run_ts, options)
    batch.run(args.until)
    if batch.summary.exists():
        _show(batch.summary.read())


def jobs(_: Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def run(args: Namespace) -> None:
    """Run one job, and show or save its result."""
    job = all_jobs()[args.job]
    result = job(
        build_session(),
        args.data_dir,
        **_get_provided_options(job, args, ["out_dir", "run_ts"]),
    )
    _show_or_save(result, args)


def sql(args: Namespace) -> None:
    """Run a Spark SQL query on the tables of a warehouse, and show or save its result."""
    warehouse = _open_warehouse(args)
    warehouse.register_views()
    _show_or_save(warehouse.spark.sql(args.query), args)


def inject(args: Namespace) -> None:
    """Damage the loaded shipments of a warehouse on purpose."""
    fault = SCENARIOS[args.scenario].fault
    settings = _get_provided_options(fault, args, list(FAULT_OPTIONS))
    corrupt_loaded_shipments(_open_warehouse(args), partial(fault, **settings))


def check(args: Namespace) -> None:
    """Profile the loaded shipments of a warehouse and show their drift."""
    warehouse = _open_warehouse(args)
    _show(check_quality(warehouse, warehouse.shipments.read_as_stored(), args.run_ts))


def restore(args: Namespace) -> None:
    """Recreate the loaded shipments of a warehouse from the last staged batch."""
    restore_shipments(_open_warehouse(args))


def _add_scenario_parsers(command: ArgumentParser) -> None:
    scenarios = command.add_subparsers(dest="scenario", required=True)
    for name, scenario in SCENARIOS.items():
        parser = scenarios.add_parser(name)
        for option, parameter in inspect.signature(scenario.fault).parameters.items():
            if option in FAULT_OPTIONS:
                hint = f"default: {parameter.default}"
                parser.add_argument(
                    f"--{option}", type=FAULT_OPTIONS[option], help=hint
                )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quaywatch", description=__doc__)
    commands = parser.add_subparsers(required=True)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    this_morning = datetime.combine(now.date(), DAILY_RUN_TIME)

    def add(
        action: Callable, *required: str, run_ts: datetime | None = None
    ) -> ArgumentParser:
        command = commands.add_parser(action.__name__, help=action.__doc__)
        command.set_defaults(action=action)
        for name in required:
            command.add_argument(name)
        if run_ts:
            hint = "the run's UTC time (default: %(default)s)"
            command.add_argument("--run-ts", type=_utc, default=run_ts, help=hint)
        return command

    command = add(generate, "data_dir", run_ts=this_morning)
    command.add_argument("--shipments", type=int, default=10_000)
    command.add_argument("--parts", type=int, default=Catalog.parts)
    command.add_argument(
        "--days", type=int, default=SNAPSHOT_DAYS, help="days of stock counts"
    )

    command = add(daily, "data_dir", "out_dir", run_ts=this_morning)
    command.add_argument(
        "--keep-going", action="store_true", help="go on after failed data tests"
    )
    command.add_argument(
        "--until", choices=STEPS, default=STEPS[-1], help="the last step to do"
    )

    add(jobs)
    command = add(run, run_ts=this_morning)
    command.add_argument("job", choices=all_jobs(), metavar="job")
    command.add_argument("data_dir")
    command.add_argument(
        "--out-dir", help="the warehouse root, for jobs that store tables"
    )
    for with_result in (command, add(sql, "out_dir", "query")):
        with_result.add_argument(
            "--save", help="a new Parquet folder for the whole result"
        )

    _add_scenario_parsers(add(inject, "out_dir"))
    add(check, "out_dir", run_ts=now)
    add(restore, "out_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data, rather than a bug, stopped it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(args)
    except (
        GateFailed,
        BuildFailed,
        NoTrainingRows,
        RunSuperseded,
        TableNotReady,
    ) as failure:
        log.error("%s", failure)
        return 1
    return 0
