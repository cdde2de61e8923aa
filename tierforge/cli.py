"""Run any job from the command line: ``python -m tierforge JOB FOLDER``."""

import argparse
import datetime
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from tierforge import plans, streaming
from tierforge.models.forest import ForestSettings
from tierforge.session import get_session

# Job parameters that can be set from the command line, with their parsers and help texts.
_OPTIONS = {
    "work_dir": (
        str,
        "folder for tables, logs and exports; name it again to resume or to reuse features",
    ),
    "run_date": (
        datetime.date.fromisoformat,
        "names the export, YYYY-MM-DD; today by default",
    ),
    "repeats": (int, "how often the students are dealt into folds"),
    "folds": (int, "folds per repeat"),
    "patterns": (
        json.loads,
        'name patterns for the features of some stages, such as {"2vs3": ["pos", "rank"]}',
    ),
    "setups": (
        json.loads,
        'named choices of such patterns to compare, such as {"lean": {"2vs3": ["pos"]}}',
    ),
    "interval": (
        str,
        "keep the stream running and look for input this often, such as '1 minute'",
    ),
}


def _has_job_signature(function: Callable) -> bool:
    required_params = [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]
    return required_params in (["spark", "data_dir"], ["spark", "text_dir"])


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages that require only a session and an input directory, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _has_job_signature(function)
                ):
                    jobs[name] = function
    return jobs


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierforge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("folder", help="folder of the inputs")
        job_parser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        parameters = inspect.signature(job).parameters
        for option, (parse, help_text) in _OPTIONS.items():
            if option in parameters:
                job_parser.add_argument(
                    _to_cli_flag(option),
                    type=parse,
                    help=help_text,
                    default=argparse.SUPPRESS,
                )
        for field in fields(ForestSettings) if "settings" in parameters else ():
            default = getattr(parameters["settings"].default, field.name)
            job_parser.add_argument(
                _to_cli_flag(field.name),
                type=int,
                default=default,
                help=f"default {default}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("folder")
    output_dir = options.pop("output")
    if forest_options := {
        field.name: options.pop(field.name)
        for field in fields(ForestSettings)
        if field.name in options
    }:
        options["settings"] = ForestSettings(**forest_options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tierforge").setLevel(logging.INFO)

    result_df = job(get_session(), input_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)
