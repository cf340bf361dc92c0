"""Generate argparse subcommands from functions: parameters become arguments and docstrings become help text."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cabstand.session import build_session
from cabstand.storage.warehouse import Warehouse


def add_commands(
    parser: argparse.ArgumentParser, metavar: str, *modules: ModuleType
) -> argparse._SubParsersAction:
    """Add a subcommand to ``parser`` for each public function in ``modules``."""
    subparsers = parser.add_subparsers(required=True, metavar=metavar)
    for module in modules:
        for function in _iter_public_functions(module):
            _add_command(subparsers, function)
    return subparsers


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv``, call the selected function, and write or show any DataFrame it returns."""
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)

    args["spark"] = spark = SparkSession.getActiveSession() or build_session()
    if args.get("warehouse"):
        args["warehouse"] = Warehouse(spark, args["warehouse"], args["namespace"])
    function = args["function"]
    result = function(
        **{name: args[name] for name in inspect.signature(function).parameters}
    )
    if args.get("output"):
        result.write.parquet(args["output"])
    elif result is not None:
        result.show(args["show"], truncate=False)


def _iter_public_functions(module: ModuleType) -> Iterator[Callable]:
    for name, value in vars(module).items():
        if (
            inspect.isfunction(value)
            and value.__module__ == module.__name__
            and not name.startswith("_")
        ):
            yield value


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: type
) -> None:
    value_type = (*typing.get_args(annotation), annotation)[0]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=value_type)
        return
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": value_type,
            "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
        }
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _add_command(subparsers: argparse._SubParsersAction, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    parser.set_defaults(function=function)
    annotations = typing.get_type_hints(function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name == "warehouse":
            required = parameter.default is parameter.empty
            parser.add_argument(
                "--warehouse",
                required=required,
                help="folder that holds the stored tables",
            )
            parser.add_argument(
                "--namespace", default="trips", help="their namespace in the catalog"
            )
        elif parameter.name != "spark":
            _add_parameter(parser, parameter, annotations[parameter.name])
    if annotations["return"] is DataFrame:
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        parser.add_argument(
            "--show", type=int, default=40, help="how many rows to show"
        )
