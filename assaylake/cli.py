"""Command-line interface, run with ``python -m assaylake <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from assaylake import commands
from assaylake.entities import ENTITIES, Entity
from assaylake.registry import all_queries, public_functions, get_docstring_summary
from assaylake.session import session_builder
from assaylake.sources.lake import Lake, Run


def _parse_entity(name: str) -> Entity:
    entities = {entity.name: entity for entity in ENTITIES}
    if name not in entities:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(entities)}")
    return entities[name]


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# argparse settings for each command parameter. Parameters with no default in the command's signature are required.
_OPTIONS = {
    "batch": dict(
        type=int,
        help="the delivery's number, counting upwards; repeating one changes nothing",
    ),
    "batch_files": dict(
        type=int, help="take at most this many input files into one batch"
    ),
    "customers": dict(nargs="+", help="their ids"),
    "database": dict(help="the database, which is created if need be"),
    "days": dict(
        type=date.fromisoformat, nargs="+", help="the landing days, as ISO dates in UTC"
    ),
    "entities": dict(
        type=_parse_entity, nargs="+", help="only these entities, in this order"
    ),
    "entity": dict(type=_parse_entity, help="another entity than transaction"),
    "every": dict(
        help="keep looking at this interval, such as '1 minute', instead of stopping when done"
    ),
    "jobs": dict(
        nargs="+",
        choices=commands.STREAMS,
        help="the streaming jobs to run side by side",
    ),
    "only_new": dict(
        action="store_true",
        help="pass over the landed files that an earlier run has copied",
    ),
    "since": dict(
        type=_parse_timestamp, help="an ISO date or time, in UTC unless it names a zone"
    ),
    "star_schema": dict(
        action="store_true", help="publish all seven tables of the star schema"
    ),
    "statement": dict(help="the text of the query"),
    "strict": dict(
        action="store_true",
        help="fail on unexpected columns or an entity without files",
    ),
    "tables": dict(help="the folder that holds the input tables"),
}


def _command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading lake and run parameters."""
    return list(inspect.signature(command).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output",
        help="write the whole result as Parquet to this new folder instead of showing it",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    common_parser.add_argument(
        "--job-name", help="recorded in the audit; the command's name by default"
    )

    parser = argparse.ArgumentParser(
        prog="assaylake", description="Admit, validate and publish financial records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in public_functions(commands).items():
        command_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=get_docstring_summary(command),
            description=get_docstring_summary(command),
        )
        command_parser.add_argument(
            "--lake", required=True, help="the lake's root folder or URI"
        )
        command_parser.add_argument(
            "--run-id", help="repeat this run, replacing what it appended"
        )
        for parameter in _command_parameters(command):
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            command_parser.add_argument(
                flag,
                required=required,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )

    query_parser = subparsers.add_parser(
        "query",
        parents=[common_parser],
        help="Run a named query over a folder of input tables.",
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--tables", required=True, **_OPTIONS["tables"])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _run_command(
    spark: SparkSession, args: argparse.Namespace, job_name: str
) -> DataFrame | None:
    if args.command == "query":
        return all_queries()[args.name](spark, args.tables)
    command = public_functions(commands)[args.command]
    command_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _command_parameters(command)
    }
    return command(
        Lake(spark, args.lake), Run.start(job_name, args.run_id), **command_kwargs
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {get_docstring_summary(query)}"
                for name, query in all_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    job_name = args.job_name or args.command
    result = _run_command(session_builder(job_name).getOrCreate(), args, job_name)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
