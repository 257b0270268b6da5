"""Reading the arguments and running the chosen command."""

from __future__ import annotations

import argparse
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from holdfast.cli import commands
from holdfast.cli.run import BadOptions, ChecksFailed, Run
from holdfast.operators.metrics import MEASURES
from holdfast.queries.listing import all_queries
from holdfast.sources.warehouse import MissingTable

_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "the folder that results are published to",
    },
    "--data": {
        "help": "a folder of <table>.parquet inputs, for tables that the warehouse lacks"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to compute for (default: now)",
    },
    "--source": {"required": True, "help": "the folder of files to take in"},
    "--multiline": {
        "action": "store_true",
        "help": "let quoted fields hold line breaks",
    },
    "--party": {"action": "append", "help": "only this party's rows; may be repeated"},
    "--moratoriums": {"help": "a Parquet table of state, start_date and end_date"},
    "--feed-only": {
        "action": "store_true",
        "help": "apply moratoriums to the outbound feed alone",
    },
    "--exact-age": {"action": "store_true", "help": "count age in completed years"},
    "--model": {
        "type": pkgutil.resolve_name,
        "help": "a language model, as module:function",
    },
    "--embedder": {
        "type": pkgutil.resolve_name,
        "help": "an embedding model, as module:function",
    },
    "--every": {"help": "keep running at this interval, such as '20 minutes'"},
    "--output": {"help": "write all result rows to this new Parquet folder"},
}
_COMMON_OPTIONS = ("--warehouse", "--data", "--as-of")
_FILE_OPTIONS = ("--source", "--multiline")
_RULE_OPTIONS = ("--moratoriums", "--feed-only", "--exact-age")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Exits with 1 if its checks fail, and with 2 if it cannot start."""
    options = build_parser().parse_args(arguments)
    try:
        options.command(Run(options))
    except (BadOptions, ChecksFailed, MissingTable) as problem:
        print(problem, file=sys.stderr)
        return 1 if isinstance(problem, ChecksFailed) else 2
    return 0


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each takes its help from its docstring."""
    parser = argparse.ArgumentParser(
        prog="holdfast",
        description="Customer retention analytics and next best actions.",
    )
    parser.add_argument(
        "--master", help="the Spark master (default: as submitted, else local)"
    )
    parser.set_defaults(data=None, as_of=None, output=None)
    parser.set_defaults(moratoriums=None, feed_only=False, exact_age=False)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Run], None], *options: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        choice = choices.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        choice.set_defaults(command=command)
        for option in options:
            choice.add_argument(option, **_OPTIONS[option])
        return choice

    add(commands.rebuild, *_FILE_OPTIONS, *_COMMON_OPTIONS, *_RULE_OPTIONS)
    add(commands.nightly, *_COMMON_OPTIONS, *_RULE_OPTIONS)
    add(commands.sync, *_COMMON_OPTIONS, *_RULE_OPTIONS)
    add(commands.rollover, *_COMMON_OPTIONS, *_RULE_OPTIONS, "--output")
    add(commands.load, *_FILE_OPTIONS, "--warehouse")
    add(commands.merge, *_FILE_OPTIONS, *_COMMON_OPTIONS, *_RULE_OPTIONS, "--embedder")
    add(commands.validate, "--warehouse", "--data")
    add(commands.export, "--warehouse", "--data").add_argument(
        "--compression", default="none", choices=("none", "gzip", "bzip2")
    )
    add(commands.restore, "--source", "--warehouse", "--output").add_argument(
        "--against", help="a folder of <table>.parquet to reconcile each column with"
    )
    add(commands.curate, *_COMMON_OPTIONS, "--exact-age")
    add(commands.ask_model, *_COMMON_OPTIONS, "--model")
    add(commands.enrich, *_COMMON_OPTIONS)
    add(commands.customers, *_COMMON_OPTIONS, "--exact-age")
    add(commands.recommend, *_COMMON_OPTIONS, *_RULE_OPTIONS)
    add(commands.serve, *_COMMON_OPTIONS, *_RULE_OPTIONS).add_argument(
        "--feed",
        action="store_true",
        help="also publish the allowed actions for outside systems",
    )
    add(commands.pages, *_COMMON_OPTIONS, *_RULE_OPTIONS)
    page = add(commands.page, "--warehouse", "--output")
    wanted = page.add_mutually_exclusive_group(required=True)
    wanted.add_argument("--party", **_OPTIONS["--party"])
    wanted.add_argument("--parties", help="a Parquet table with a party_id column")
    add(commands.guardrails, "--warehouse", "--data")
    add(commands.audit, "--warehouse", "--data", "--output").add_argument(
        "subject", choices=commands.AUDITS
    )
    add(commands.execute, *_COMMON_OPTIONS, *_RULE_OPTIONS)
    log = add(commands.log, *_COMMON_OPTIONS, *_RULE_OPTIONS)
    entered = log.add_mutually_exclusive_group(required=True)
    entered.add_argument(
        "--source", help="a Parquet table with party_id and action_type at least"
    )
    entered.add_argument(
        "--entry", nargs=2, metavar=("PARTY", "ACTION"), help="'*' is a hold"
    )
    log.add_argument("--by", help="the agent behind the entry")
    log.add_argument("--notes", help="a note on the entry")
    add(commands.embed, "--warehouse", "--data", "--embedder")
    add(commands.index, "--warehouse", "--data")
    add(commands.sync_search, "--warehouse", "--data", "--embedder")
    add(commands.search, "--warehouse", "--data", "--output").add_argument(
        "method", choices=commands.SEARCH_METHODS
    )
    add(commands.answer, "--warehouse", "--data", "--model")
    add(commands.train, *_COMMON_OPTIONS, "--output").add_argument(
        "model_name", choices=commands.TRAINERS
    )
    add(commands.predict, *_COMMON_OPTIONS, "--output").add_argument(
        "model_name", choices=commands.TRAINERS
    )
    stream = add(
        commands.stream, "--source", *_COMMON_OPTIONS, *_RULE_OPTIONS, "--every"
    )
    stream.add_argument("job", choices=commands.STREAM_INPUTS)
    stream.add_argument(
        "--replies", help="for pages: the folder in which the replies arrive"
    )
    report = add(commands.report, "--warehouse", "--party", "--output")
    report.add_argument("name", choices=commands.REPORTS)
    show = add(commands.show, "--warehouse", "--party", "--output")
    show.add_argument(
        "table", help="a published table, such as serving/recommendations"
    )
    metrics = add(commands.metrics, "--warehouse", "--output")
    metrics.add_argument("--by", nargs="+", help="the columns to group by")
    metrics.add_argument("--measure", nargs="+", choices=MEASURES, help="default: all")
    metrics.add_argument(
        "--where", default="TRUE", help="a SQL condition on either table"
    )
    add(commands.sql, "--warehouse", "--output").add_argument("statement")
    compact = add(commands.compact, "--warehouse")
    compact.add_argument("table")
    compact.add_argument(
        "--buckets", type=int, help="lay it out by party in so many folders"
    )
    add(commands.superseded, "--warehouse").add_argument("table")
    add(commands.queries)
    query = add(commands.query, "--output")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="a folder of <table>.parquet inputs"
    )
    return parser
