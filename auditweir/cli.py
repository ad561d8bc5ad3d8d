"""Command-line interface: `python -m auditweir COMMAND`, or this package's `__main__.py` under `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from auditweir import batch
from auditweir.operators.approval import Policy
from auditweir.plans.scratch import temporary_steps
from auditweir.queries import catalog
from auditweir.session import build_session
from auditweir.sources.audit_log import FORMATS
from auditweir.streaming import approvals, dashboards, hops, watchers
from auditweir.streaming.runner import TriggerConfig


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a built-in job (see `list`) on a directory of tables."""
    if name not in catalog():
        raise SystemExit(f"there is no job called {name}; see `auditweir list`")
    return catalog()[name](spark, tables)


# A command's required options are the parameters of its function that have no default.
COMMANDS: dict[str, Callable] = {
    "ship": hops.ship,
    "transform": hops.transform,
    "load": hops.load,
    "replay": hops.replay,
    "run-all": hops.run_all_hops,
    "switch-policy": hops.switch_policy,
    "metrics": hops.batch_metrics,
    "hunt": batch.hunt,
    "import-store": batch.import_store,
    "backfill-stamps": batch.backfill_stamps,
    "settle-store": batch.settle_store,
    "export-store": batch.export_store,
    "export-bulk": batch.export_bulk,
    "compact-allowlist": batch.compact_allowlist,
    "expire": batch.expire,
    "expired-files": batch.expired_files,
    "quarantine": batch.quarantine,
    "track-allowlist": approvals.track_allowlist,
    "stamp-as-arrived": approvals.stamp_as_arrived,
    "alert-execs": approvals.alert_unapproved_execs,
    "count-hourly": dashboards.count_hourly,
    "count-daily": dashboards.count_daily,
    "heavy-hitters": dashboards.track_heavy_hitters,
    "denied-bursts": watchers.watch_denied_bursts,
    "open-requests": watchers.watch_open_requests,
    "new-sources": watchers.watch_new_sources,
    "sessions": watchers.watch_sessions,
    "query": query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. DataFrame results are shown or written; each hop report is printed as one JSON line."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in catalog().items():
            print(f"{name:32}{_get_job_summary(job)}")
        return
    job = COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if getattr(args, "every", None) is not None:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("auditweir").setLevel(logging.INFO)
    with temporary_steps(spark):
        _output_result(job(spark, **_get_job_arguments(job, args)), args)


def _output_result(
    result: DataFrame | hops.HopReport | Sequence[hops.HopReport] | None,
    args: argparse.Namespace,
) -> None:
    if isinstance(result, DataFrame) and args.output:
        result.write.save(args.output, format=args.output_format)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=60)
    elif result is not None:
        for report in result if isinstance(result, Sequence) else [result]:
            print(json.dumps(asdict(report)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="auditweir", description="Kubernetes audit analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made jobs.")
    for name, job in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=_get_job_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job, eval_str=True)
    for name, parameter in list(signature.parameters.items())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(f"--{name.replace('_', '-')}", required=True)
    if "pace" in signature.parameters:
        parser.add_argument(
            "--every",
            type=float,
            metavar="SECONDS",
            help="keep running, with a batch this often",
        )
        parser.add_argument(
            "--max-files", type=int, help="the most files that one batch reads"
        )
    if "mapping" in signature.parameters:
        parser.add_argument("--allowlist", help="the changelog to stamp execs against")
        parser.add_argument(
            "--as-arrived",
            action="store_true",
            help="stamp by the allowlist of each record's time",
        )
        parser.add_argument(
            "--field-map",
            help="a Parquet table of source_path and ecs_path to set further fields by",
        )
        parser.add_argument(
            "--ingested", action="store_true", help="add event.ingested to documents"
        )
    if signature.parameters.keys() & {"mapping", "policy"}:
        default_policy = (
            signature.parameters["policy"].default
            if "policy" in signature.parameters
            else Policy.GROUP
        )
        parser.add_argument(
            "--policy",
            type=Policy,
            default=default_policy,
            help="what the allowlist names: group or user",
        )
    if signature.parameters.keys() & {"mapping", "default_cluster"}:
        parser.add_argument(
            "--default-cluster", help="the cluster of events that name none"
        )
    if "log_format" in signature.parameters:
        parser.add_argument("--log-format", choices=FORMATS, default=FORMATS[0])
    if "gzip" in signature.parameters:
        parser.add_argument("--gzip", action="store_true", help="compress the files")
    if "now" in signature.parameters:
        parser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="default: the time of the newest record",
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the result to this new folder instead of showing it"
        )
        parser.add_argument(
            "--output-format", choices=["parquet", "json"], default="parquet"
        )
        parser.add_argument("--show", type=int, default=20, metavar="ROWS")


def _get_job_arguments(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(
            None if args.every is None else timedelta(seconds=args.every),
            args.max_files,
        )
    if "mapping" in parameters:
        job_kwargs["mapping"] = hops.Mapping(
            **{field.name: getattr(args, field.name) for field in fields(hops.Mapping)}
        )
    return job_kwargs


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]
