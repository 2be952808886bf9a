"""Run a job from the command line: `python -m paycohort <job> <data folder> [options]`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from paycohort.models.retention import ForestSettings
from paycohort.plans.catalogue import JOB_MODULES, discover_jobs
from paycohort.runtime import build_session
from paycohort.streaming.arrivals import BatchLimits

# Job parameters of these types are exposed as CLI options.
_OPTION_TYPES = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
}
# Parameters with these names expand to one CLI option per dataclass field.
_SETTINGS_CLASSES = {"forest": ForestSettings, "pace": BatchLimits}


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(_build_parser(areas).parse_args(argv))
    job = options.pop("job")
    show_rows = options.pop("show")
    output_path = options.pop("save_to")
    for name in _SETTINGS_CLASSES.keys() & inspect.signature(job).parameters:
        options[name] = _SETTINGS_CLASSES[name](
            *(
                options.pop(field.name)
                for field in dataclasses.fields(_SETTINGS_CLASSES[name])
            )
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paycohort").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(show_rows, truncate=50)


def _build_parser(areas: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paycohort", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in discover_jobs(areas).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="new folder to write the result to, as Parquet",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = dict(inspect.signature(job).parameters)
    for name in _SETTINGS_CLASSES.keys() & parameters:
        parameters |= inspect.signature(_SETTINGS_CLASSES[name]).parameters
    for name, parameter in parameters.items():
        option_kwargs = _OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
        # A secret passed on the command line would be visible in the process list.
        if option_kwargs is not None and name not in ("data_dir", "secret"):
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                help=f"default: {parameter.default}",
                **option_kwargs,
            )


if __name__ == "__main__":
    main()
