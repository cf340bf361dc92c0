"""Command-line interface. Each job and query function is a subcommand whose arguments mirror its parameters."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from cabstand import jobs
from cabstand.analytics import queries as analytics
from cabstand.commands import add_commands, run_command
from cabstand.ingest import queries as ingest
from cabstand.ingest.monthly import LoadFailedError
from cabstand.maintenance import queries as maintenance
from cabstand.models import queries as models
from cabstand.models.catalog import MissingModel
from cabstand.plans import queries as plans
from cabstand.quality import queries as quality
from cabstand.reports import queries as reports
from cabstand.sources.pages import IncompletePaginationError
from cabstand.streaming import queries as streaming

logger = logging.getLogger(__name__)

_QUERY_MODULES = (
    ingest,
    maintenance,
    models,
    plans,
    quality,
    reports,
    analytics,
    streaming,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="cabstand", description="Load, clean, check and analyse trips with Spark."
    )
    subparsers = add_commands(parser, "COMMAND", jobs)
    query_parser = subparsers.add_parser(
        "query", help="Run a model, check or report on the raw tables of a data folder."
    )
    add_commands(query_parser, "NAME", *_QUERY_MODULES)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a load or data quality check fails or a model is not found."""
    try:
        run_command(build_parser(), argv)
    except (
        LoadFailedError,
        MissingModel,
        IncompletePaginationError,
        jobs.ChecksFailedError,
    ) as exc:
        logger.error("%s", exc)
        return 1
    return 0
