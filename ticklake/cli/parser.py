"""The arguments of the commands. Options that several commands share come in named groups."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from ticklake.cli import commands
from ticklake.operators.messages import DEFAULT_SHARDS
from ticklake.plans.marts import REFRESH_MINUTES
from ticklake.quality.suites import LOOKBACK_MINUTES
from ticklake.queries.index import all_queries
from ticklake.sources.message_log import EARLIEST, LATEST, TOPIC
from ticklake.storage.days import TABLE_FORMATS
from ticklake.storage.lakehouse import Lakehouse
from ticklake.streaming import medallion
from ticklake.streaming.live import feed

LIVE_JOBS = (
    "quotes",
    "activity",
    "sectors",
    "bursts",
    "alerts",
    "feed",
    "quality",
    "quarantine",
)
PANELS = ("activity", "closes", "turnover", "candles", "sectors")


def build_parser() -> ArgumentParser:
    """The parser of all commands. It leaves the chosen one in `run`."""
    parser = ArgumentParser("ticklake", description="A market-tick lakehouse on Spark.")
    parser.set_defaults(format=Lakehouse.table_format)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *groups: Callable[[ArgumentParser], None]) -> ArgumentParser:
        added = choices.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for add_options in groups:
            add_options(added)
        return added

    command = add(commands.seed, _data, _output)
    command.add_argument(
        "--no-feed", action="store_true", help="use only the static prices"
    )

    command = add(commands.publish, _log)
    command.add_argument("--ticks", required=True, help="Parquet table of typed ticks")

    command = add(commands.stream, _lake, _log, _pace, _state)
    command.add_argument("--start", choices=[LATEST, EARLIEST], default=LATEST)
    command.add_argument(
        "--triggers",
        type=float,
        nargs=3,
        default=medallion.LIVE_TRIGGERS,
        metavar=medallion.Triggers._fields,
        help="seconds between batches",
    )

    command = add(
        commands.live, _lake, _data, partial(_log, required=False), _pace, _state
    )
    command.add_argument("jobs", nargs="+", choices=LIVE_JOBS)
    command.add_argument(
        "--trigger", type=float, default=10, help="seconds between batches"
    )
    command.add_argument(
        "--hold", default=feed.HOLD, help="how long ticks wait for the feed"
    )

    command = add(commands.batch, _lake, _clock)
    command.add_argument(
        "--instruments", help="listed symbols; adds the checkpoint to the gate"
    )

    add(commands.register, _lake)

    command = add(commands.checkpoint, _lake, _clock)
    command.add_argument(
        "--instruments", required=True, help="Parquet table of listed symbols"
    )
    command.add_argument("--table", help="catalog table to check in place of silver")
    command.add_argument(
        "--minutes", type=int, default=LOOKBACK_MINUTES, help="how far back"
    )

    add(commands.models, _lake)

    command = add(commands.refresh, _lake, _clock)
    command.add_argument(
        "--minutes", type=int, default=REFRESH_MINUTES, help="how far back"
    )

    add(commands.compact, _lake)
    add(commands.superseded, _lake)
    add(commands.replay, _lake)
    add(commands.rebuild, _lake)

    command = add(commands.recover, _lake)
    command.add_argument(
        "--since", type=date.fromisoformat, help="first day; default: all days"
    )

    command = add(commands.republish, _lake, _log)
    command.add_argument(
        "--shards", type=int, default=DEFAULT_SHARDS, help="shards of the new log"
    )

    command = add(commands.merge, _lake, _data)
    command.add_argument(
        "--days", type=date.fromisoformat, nargs="+", help="default: all days"
    )

    command = add(commands.candles, _lake, _data)
    command.add_argument(
        "--widths", type=int, nargs="+", required=True, metavar="MINUTES"
    )

    add(commands.repair, _lake, _data)

    command = add(commands.board, _lake, _clock, _output)
    command.add_argument("panel", choices=PANELS)
    command.add_argument(
        "--symbols", nargs="+", default=[], help="symbols of the closes panel"
    )

    command = add(commands.sql, _lake, _output)
    command.add_argument("statement")

    command = add(commands.query, _data, _state, _output)
    command.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see below"
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )
    return parser


def _lake(command: ArgumentParser) -> None:
    command.add_argument("--root", required=True, help="folder of the lakehouse")
    command.add_argument(
        "--format", choices=TABLE_FORMATS, default=Lakehouse.table_format
    )
    command.add_argument("--layer-schema", default=Lakehouse.layer_schema)
    command.add_argument("--analytics-schema", default=Lakehouse.analytics_schema)


def _log(command: ArgumentParser, required: bool = True) -> None:
    where = command.add_mutually_exclusive_group(required=required)
    where.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    where.add_argument("--log-folder", help="folder that stands in for the topic")
    command.add_argument("--topic", default=TOPIC)


def _pace(command: ArgumentParser) -> None:
    command.add_argument(
        "--catch-up", action="store_true", help="stop once all input is processed"
    )
    command.add_argument(
        "--max-per-batch", type=int, help="Kafka messages, or files, per batch"
    )
    command.add_argument(
        "--min-tasks", type=int, help="least number of tasks that decode"
    )


def _state(command: ArgumentParser) -> None:
    command.add_argument(
        "--heap-state", action="store_true", help="do not keep state in RocksDB"
    )


def _data(command: ArgumentParser) -> None:
    command.add_argument("--data", required=True, help="folder of the input tables")


def _clock(command: ArgumentParser) -> None:
    command.add_argument(
        "--now", type=_instant, help="ISO-8601 time in place of the clock"
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    command.add_argument(
        "--rows", type=int, default=100, help="rows to print without --output"
    )


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
