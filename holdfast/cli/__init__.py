"""Command-line interface with one subcommand per job."""

from holdfast.cli.parser import main

__all__ = ["main"]
