"""Command-line interface for the report, infer and validate workflows and for running jobs."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scoreloom import learning, plans, streaming
from scoreloom.operators.checks import Expectations, RowCount
from scoreloom.operators.inference import Pacing
from scoreloom.operators.summaries import result_totals
from scoreloom.plans import inputs
from scoreloom.plans.inference import batch_infer, read_prompts
from scoreloom.plans.reports import write_eval_report
from scoreloom.plans.validation import validate_workbook_folder
from scoreloom.session import build_session
from scoreloom.sources.endpoint import EchoEndpoint, HttpEndpoint
from scoreloom.sources.versions import get_current_folder, publish_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print("scoreloom:", str(error).partition("\n")[0], file=sys.stderr)
        return 2


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, learning)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if module_info.name != inputs.__name__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    print(write_eval_report(spark, args.scores, args.output, args.metadata).folder)
    return 0


def _infer(spark: SparkSession, args: argparse.Namespace) -> int:
    prompts = read_prompts(spark, args.prompts)
    # Write dry-run output separately, or a later real run would treat the echoed prompts as
    # completed responses and send no requests.
    output = f"{args.output}/dry_run" if args.dry_run else args.output
    endpoint = EchoEndpoint() if args.dry_run else HttpEndpoint(keyless=args.no_key)
    pacing = Pacing(args.parallelism, 0 if args.dry_run else args.pause)
    results = batch_infer(
        prompts, args.model, output, endpoint, pacing, args.retry_failed
    )
    result_totals(results).show()
    print(get_current_folder(spark, f"{output}/report"))
    return 0


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    row_counts = [
        RowCount(name, int(rows), condition) for name, rows, condition in args.expect
    ]
    expectations = Expectations(
        row_counts or Expectations.row_counts, args.min_success_rate
    )
    validation = validate_workbook_folder(
        spark, args.workbooks, args.output, expectations
    )
    if not validation.passed:
        validation.verdicts.filter("NOT passed").show(truncate=False)
    print(
        "passed" if validation.passed else "failed",
        get_current_folder(spark, args.output),
    )
    return 0 if validation.passed else 1


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = discover_jobs()[args.job]
    result = job(
        spark,
        args.data_dir,
        **dict(_parse_job_argument(job, setting) for setting in args.set),
    )
    if args.save:
        result = publish_table(result, args.save)
    result.show()
    return 0


def _parse_job_argument(
    job: Callable[..., DataFrame], setting: str
) -> tuple[str, object]:
    """Parse NAME=VALUE based on the parameter's default type. Lists and dataclasses use JSON."""
    name, _, raw_value = setting.partition("=")
    _, _, *parameters = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no parameter {name!r}; it takes {list(defaults)}"
        )
    default = defaults[name]
    if default is None or isinstance(default, str):
        return name, raw_value
    if isinstance(default, tuple) and not raw_value.startswith("["):
        raw_value = (
            f"[{json.dumps(raw_value) if isinstance(default[0], str) else raw_value}]"
        )
    value = json.loads(raw_value)
    return name, replace(default, **value) if is_dataclass(default) else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser(
        "report", help="write the evaluation report as CSV and XLSX"
    )
    report.add_argument("scores", help="folder of CSV files, or a Parquet table")
    report.add_argument("output")
    report.add_argument(
        "--metadata", help="CSV or Parquet facts about models; may be absent"
    )
    report.set_defaults(run=_report)

    infer = commands.add_parser(
        "infer", help="ask a model every prompt and save the results"
    )
    infer.add_argument(
        "prompts", help="CSV or Parquet with prompt_id, question and stream"
    )
    infer.add_argument("output")
    infer.add_argument("--model", required=True)
    infer.add_argument("--parallelism", type=int, default=Pacing.parallelism)
    infer.add_argument(
        "--pause", type=float, default=Pacing.pause, help="seconds after a call"
    )
    infer.add_argument(
        "--dry-run", action="store_true", help="echo the prompts, send nothing"
    )
    infer.add_argument("--no-key", action="store_true", help="the service needs no key")
    infer.add_argument(
        "--retry-failed", action="store_true", help="resend earlier failures"
    )
    infer.set_defaults(run=_infer)

    validate = commands.add_parser(
        "validate", help="check result workbooks; exit 1 if any fails"
    )
    validate.add_argument(
        "workbooks", help="folder of XLSX files, or a Parquet table of them"
    )
    validate.add_argument("output")
    validate.add_argument(
        "--expect",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "ROWS", "CONDITION"),
        help="a row count to hold every workbook to, in place of the default ones",
    )
    default_min_success_rate = Expectations.minimum_success_rate
    validate.add_argument(
        "--min-success-rate", type=float, default=default_min_success_rate
    )
    validate.set_defaults(run=_validate)

    run = commands.add_parser("run", help="run a job on a folder of Parquet tables")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--save", help="where to publish the returned rows as Parquet")
    run.set_defaults(run=_run)

    commands.add_parser("jobs", help="list the jobs")
    return parser
