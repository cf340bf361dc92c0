"""Command-line interface for the corpus jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cabstand.commands import add_commands, run_command
from cabstand.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="cabstand.llm", description="Prepare documents for training with Spark."
    )
    add_commands(parser, "COMMAND", jobs)
    run_command(parser, argv)


if __name__ == "__main__":
    main()
