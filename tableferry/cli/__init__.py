"""Command-line interface. Exits with 0 on success, 1 if a job fails or stores differ, and 2 on an invalid request."""

from __future__ import annotations

import logging
import tomllib
from argparse import ArgumentParser
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException

from tableferry.cli.arguments import ARGUMENTS
from tableferry.cli.commands import COMMANDS
from tableferry.config import open_stores
from tableferry.errors import FerryError, RequestError
from tableferry.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per registered command."""
    parser = ArgumentParser(prog="tableferry", description=__doc__)
    parser.add_argument(
        "--config", type=Path, help="a TOML file that describes the stores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    try:
        config = _load_config(args.config) if args.config else {}
        args.run(open_stores(build_session(settings=config.get("spark")), config), args)
    except (RequestError, AnalysisException) as error:
        log.error("%s", error)
        return 2
    except FerryError as error:
        log.error("%s", error)
        return 1
    return 0


def _load_config(path: Path) -> dict[str, Any]:
    try:
        return tomllib.loads(path.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise RequestError(f"cannot read the configuration {path}: {error}") from None
