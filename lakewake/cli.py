"""Load a source table, publish its changes, ingest a topic, and query or maintain the lake."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from lakewake import commands
from lakewake.feed import SHOP_EVENTS
from lakewake.jobs.load import DEFAULT_BATCH_SIZE
from lakewake.jobs.maintenance import DEFAULT_ROWS_PER_FILE
from lakewake.jobs.progress import DEFAULT_LEASE_SECONDS, RunInProgress
from lakewake.jobs.update import DEFAULT_SAMPLE_SIZE
from lakewake.operators.monitoring import LAG_LIMIT_BYTES
from lakewake.plans.catalog import PLANS
from lakewake.session import build_session
from lakewake.sources.journal import ConcurrentChange
from lakewake.sources.lake import DEFAULT_DATABASE
from lakewake.sources.registry import UnknownSchema
from lakewake.streaming.job import EVERY_MINUTE

log = logging.getLogger(__name__)

Parser = argparse.ArgumentParser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakewake").setLevel(logging.INFO)
    spark = build_session(
        "lakewake", options.master, options.metastore, dict(options.conf)
    )
    try:
        return options.command(spark, options) or 0
    except (RunInProgress, ConcurrentChange, UnknownSchema) as refusal:
        log.error("%s", refusal)
        return 1


def _build_parser() -> Parser:
    parser = Parser(prog="lakewake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable, epilog: str | None = None
    ) -> Callable:
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in (_session, *option_groups):
            add_options(subparser)
        return subparser.add_argument

    option = add(commands.create, _database)
    option("url", help="JDBC URL of the database")

    option = add(commands.load, _source)
    option("file")
    option("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    option("--max-batches", type=int)
    option(
        "--pause",
        type=float,
        metavar="SECONDS",
        help="commit batch by batch, with a pause",
    )
    option("--strict", action="store_true", help="stop at the first malformed line")

    option = add(commands.update, _source)
    option(
        "--requests",
        help="Parquet table of update requests; without it, rows are drawn",
    )
    option(
        "--rows", type=int, default=DEFAULT_SAMPLE_SIZE, help="how many rows to draw"
    )
    option("--seed", type=int)

    add(commands.reset, _source)

    option = add(commands.lag, _database, _output)
    option(
        "readings",
        help="JDBC URL of a PostgreSQL database, or a Parquet table of readings",
    )
    option("--limit", type=int, default=LAG_LIMIT_BYTES, metavar="BYTES")

    add(commands.register, _table, _feed)

    option = add(commands.snapshot, _source, _table, _feed)
    option("--topic-folder", required=True)

    option = add(commands.publish, _table, _feed)
    option("envelopes")
    option("--topic-folder", required=True)
    option(
        "--quarantine",
        required=True,
        help="folder for the envelopes that cannot be used",
    )

    option = add(commands.repair, _source, _table, _feed, _lake)
    option("--topic-folder", required=True)

    option = add(commands.ingest, _topic, _table, _feed, _lake)
    option(
        "--backfill",
        action="store_true",
        help="reread the topic and fill the lake's holes",
    )

    option = add(commands.stream, _topic, _table, _feed, _lake)
    option("--every", default=EVERY_MINUTE, metavar="INTERVAL")
    option("--once", action="store_true", help="stop when the topic has nothing new")
    option(
        "--max-per-batch",
        type=int,
        help="messages from a broker, or files from a folder",
    )

    add(commands.recover, _table, _feed, _lake, _output)

    option = add(commands.sql, _table, _lake, _output)
    option("text")

    option = add(
        commands.report,
        _table,
        _lake,
        _output,
        epilog=_format_listing(commands.LAKE_REPORTS),
    )
    option("name", choices=commands.LAKE_REPORTS, metavar="NAME")

    add(commands.declaration, _table, _lake)

    option = add(commands.migrate, _table, _lake)
    option("columns", help="such as 'currency string, quantity int'")

    option = add(commands.compact, _table, _lake)
    option("--rows-per-file", type=int, default=DEFAULT_ROWS_PER_FILE)
    option("--since", type=date.fromisoformat, metavar="DATE")

    option = add(commands.retain, _table, _lake)
    option("--keep-from", type=date.fromisoformat, required=True, metavar="DATE")
    option("--dry-run", action="store_true")

    add(commands.purge, _table, _lake)

    option = add(commands.plan, _output, epilog=_format_listing(PLANS))
    option("name", choices=PLANS, metavar="NAME")
    option("--data-dir", required=True)
    option(
        "--set", action="append", type=_setting, default=[], metavar="PARAMETER=VALUE"
    )
    return parser


def _format_listing(plan_names: Iterable[str]) -> str:
    summaries = {
        name: inspect.getdoc(PLANS[name]).splitlines()[0] for name in plan_names
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return name, value


def _session(parser: Parser) -> None:
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--metastore", metavar="URI", help="Hive metastore to use as catalog"
    )
    parser.add_argument(
        "--conf", action="append", type=_setting, default=[], metavar="KEY=VALUE"
    )


def _database(parser: Parser) -> None:
    parser.add_argument(
        "--jdbc-properties",
        metavar="FILE",
        help="KEY=VALUE lines, such as user and password",
    )


def _source(parser: Parser) -> None:
    _database(parser)
    parser.add_argument(
        "--source", required=True, help="folder or JDBC URL of the source table"
    )
    parser.add_argument(
        "--rejects", help="folder for rejected lines, to load a JDBC source"
    )


def _table(parser: Parser) -> None:
    parser.add_argument("--table", default=SHOP_EVENTS.source_table)


def _feed(parser: Parser) -> None:
    parser.add_argument(
        "--registry", required=True, help="registry URL, or its Parquet table"
    )
    parser.add_argument("--schema-id", type=int, default=SHOP_EVENTS.value_schema_id)
    parser.add_argument("--key-schema-id", type=int, default=SHOP_EVENTS.key_schema_id)
    parser.add_argument(
        "--partitions",
        type=int,
        default=SHOP_EVENTS.partitions,
        help="how many to publish to",
    )
    parser.add_argument(
        "--every-version",
        action="store_true",
        help="land all registered versions of the schema",
    )


def _lake(parser: Parser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder that holds the lake")
    parser.add_argument("--database", default=DEFAULT_DATABASE)


def _topic(parser: Parser) -> None:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the broker"
    )
    origin.add_argument("--topic-folder", help="folder that holds the topic as Parquet")
    parser.add_argument(
        "--lease", type=float, default=DEFAULT_LEASE_SECONDS, metavar="SECONDS"
    )


def _output(parser: Parser) -> None:
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--output", help="new folder in which to save the result as Parquet"
    )
