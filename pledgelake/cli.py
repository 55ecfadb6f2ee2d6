"""Run a job from the command line: `python -m pledgelake JOB DATA [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pledgelake.jobs import JOBS
from pledgelake.plans.differences import snapshot_changes
from pledgelake.plans.exports import compact_store, inspect_files
from pledgelake.plans.imports import import_pledges
from pledgelake.plans.ledger import journal_status
from pledgelake.session import build_session

# These operate on text files, Parquet footers or a snapshot store, not an arbitrary table folder.
_TOOLS = (
    import_pledges,
    inspect_files,
    compact_store,
    journal_status,
    snapshot_changes,
)
_COMMANDS = JOBS | {tool.__name__: tool for tool in _TOOLS}


def int_or_none(text: str) -> int | None:
    return None if text.lower() == "none" else int(text)


# Keyword-only job parameters with these types are exposed as CLI options.
_OPTION_TYPES = {
    "date": date.fromisoformat,
    "float": float,
    "int": int,
    "int | None": int_or_none,
    "str": str,
    "str | None": str,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pledgelake", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument("data", help="the input folder")
        command.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        for option in inspect.signature(job).parameters.values():
            if (
                option.kind is option.KEYWORD_ONLY
                and option.annotation in _OPTION_TYPES
            ):
                command.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=_OPTION_TYPES[option.annotation],
                    default=option.default,
                    help="default: %(default)s",
                )
            elif option.annotation == "bool":
                command.add_argument(
                    f"--{option.name.replace('_', '-')}", action="store_true"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, data, output_path = (options.pop(name) for name in ("job", "data", "result"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pledgelake").setLevel(logging.INFO)
    result = _COMMANDS[job](build_session(), data, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
