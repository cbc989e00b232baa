"""Command-line interface: `python -m floorpulse <command>` or `spark-submit floorpulse/__main__.py`."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from floorpulse.incremental.archive import WideArchive
from floorpulse.incremental.readings import KeyedReadings
from floorpulse.incremental.rollups import PointRollups
from floorpulse.incremental.tag_history import TagHistory
from floorpulse.plans.catalog import discover_queries
from floorpulse.session import build_session
from floorpulse.sources.avro import wire_type_of
from floorpulse.sources.jdbc import POLL_INTERVAL_SECONDS, Database, JdbcTable, Poller
from floorpulse.sources.kafka import KafkaTopic
from floorpulse.sources.schemas import TABLE_SCHEMAS
from floorpulse.storage.tables import AppendTable, KeyedSink, Sink
from floorpulse.streaming import (
    alarms,
    archive,
    devices,
    points,
    readings,
    rule_state,
    windows,
)
from floorpulse.streaming.job import Source

JOBS = {
    "readings": readings.ReadingsJob,
    "avro-readings": readings.AvroReadingsJob,
    "json-points": points.JsonPointJob,
    "point-archive": points.PointArchiveJob,
    "dedup": points.DedupJob,
    "archive": archive.ArchiveJob,
    "avro-archive": archive.AvroArchiveJob,
    "fan-out": archive.FanOutJob,
    "late-messages": archive.LateMessageJob,
    "alarms": alarms.AlarmJob,
    "raw-alarms": alarms.RawAlarmJob,
    "named-rules": alarms.NamedRuleJob,
    "sustained-alarms": alarms.SustainedAlarmJob,
    "mute": alarms.MuteJob,
    "alarm-periods": alarms.AlarmPeriodJob,
    "alarm-rule-state": rule_state.AlarmRuleStateJob,
    "named-rule-state": rule_state.NamedRuleStateJob,
    "whitelist-state": rule_state.WhitelistStateJob,
    "device-state": devices.DeviceStateJob,
    "silence": devices.SilenceJob,
    "window-stats": windows.WindowStatsJob,
    "line-load": windows.LineLoadJob,
    "fault-context": windows.FaultContextJob,
    "sessions": windows.SessionJob,
}

INCREMENTAL_TABLES = {
    "readings": (KeyedReadings, "telemetry_batches"),
    "tag-history": (TagHistory, "telemetry_batches"),
    "rollups": (PointRollups, "point_readings"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is _list_queries:
        command()
    else:
        command(spark or build_session(), **options)


def _run_streaming_job(
    spark, job, every=None, kafka=None, encoding="avro", value_schema=None, **options
) -> None:
    if kafka:
        make_topic = partial(
            KafkaTopic,
            kafka["bootstrap.servers"],
            properties=kafka,
            options=options.pop("source_options", {}),
        )
        options["source"] = make_topic(options["source"]).stream(
            spark, TABLE_SCHEMAS[job.feed], encoding, value_schema
        )
        if "json_source" in options:
            options["json_source"] = make_topic(options["json_source"]).stream(
                spark, TABLE_SCHEMAS["json_messages"]
            )
    if every:
        job(spark, **options).start(every).awaitTermination()
    else:
        job(spark, **options).run()


def _run_merge(spark, table, source, target) -> None:
    table_class, feed = INCREMENTAL_TABLES[table]
    table_class(spark, target).merge(_read(spark, feed, source))


def _run_backfill(spark, source, whitelist_polls, target) -> None:
    polls = _read(spark, "whitelist_polls", whitelist_polls)
    WideArchive(spark, target).backfill(_read(spark, "device_messages", source), polls)


def _run_poller(
    spark, table, url, sql, target, properties, every_seconds, once
) -> None:
    poller = Poller(
        Database(url, properties), sql, TABLE_SCHEMAS[table], AppendTable(spark, target)
    )
    if not once:
        poller.run(spark, every_seconds)
    elif not poller.poll(spark):
        raise SystemExit(1)


def _run_query(spark, name, data_dir, output, target) -> None:
    query = discover_queries()[name]
    if target and "target" not in inspect.signature(query).parameters:
        raise SystemExit(f"{name} stores nothing besides its result; use --output")
    result = query(spark, data_dir, target) if target else query(spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _list_queries() -> None:
    for name, query in discover_queries().items():
        print(f"{name:26}{_get_doc_summary(query)}")


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        path, recursiveFileLookup=True
    )


def _get_doc_summary(obj) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _load_json(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_avro_schema(path: str) -> DataType:
    return wire_type_of(Path(path).read_text())


def _load_sink(path: str) -> Sink:
    """Build a sink from a JSON file of `KafkaTopic` or combined `Database` and `JdbcTable` arguments."""
    config = _load_json(path)
    if "topic" in config:
        return KafkaTopic(**config)
    return JdbcTable(
        Database(config.pop("url"), config.pop("properties", {})), **config
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="floorpulse",
        description="Factory telemetry on Spark. @FILE stands for the arguments in FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(command=handler)
        return subparser

    job_subparsers = add_command(
        "stream", _run_streaming_job, "run a streaming job"
    ).add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        _add_job_arguments(
            job_subparsers.add_parser(
                name,
                help=_get_doc_summary(job),
                description=job.__doc__,
                argument_default=argparse.SUPPRESS,
            ),
            job,
        )

    merge_parser = add_command(
        "merge", _run_merge, "merge one increment of a feed into a stored table"
    )
    merge_parser.add_argument("table", choices=INCREMENTAL_TABLES)
    merge_parser.add_argument(
        "--source", required=True, help="Parquet files of the increment"
    )
    merge_parser.add_argument("--target", required=True, help="folder of the table")

    backfill_parser = add_command(
        "backfill", _run_backfill, "repair the wide archive from message history"
    )
    backfill_parser.add_argument(
        "--source", required=True, help="Parquet files of device messages"
    )
    backfill_parser.add_argument("--whitelist-polls", required=True)
    backfill_parser.add_argument(
        "--target", required=True, help="folder of the archive"
    )

    poll_parser = add_command(
        "poll", _run_poller, "copy the result of a JDBC query into a table of polls"
    )
    poll_parser.add_argument(
        "table", choices=[name for name in TABLE_SCHEMAS if name.endswith("_polls")]
    )
    poll_parser.add_argument("--url", required=True)
    poll_parser.add_argument("--sql", required=True)
    poll_parser.add_argument("--target", required=True, help="folder of the polls")
    poll_parser.add_argument(
        "--properties", type=_load_json, default={}, help="JSON file, e.g. credentials"
    )
    poll_parser.add_argument(
        "--every-seconds", type=float, default=POLL_INTERVAL_SECONDS
    )
    poll_parser.add_argument("--once", action="store_true")

    query_parser = add_command(
        "query", _run_query, "run a named query over a folder of tables"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new Parquet folder for the result; by default show its top"
    )
    query_parser.add_argument(
        "--target", help="new folder for the model or table that the query stores"
    )

    add_command("list", _list_queries, "list the named queries")
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: type) -> None:
    """Add a command-line option for each job field whose type can be parsed from a string."""
    converters = {
        Source: (str, "PATH"),
        str: (str, "PATH"),
        int: (int, "N"),
        int | None: (int, "N"),
        Column | str | None: (str, "SQL"),
        Sink | None: (_load_sink, "SINK.json"),
        Sink | KeyedSink | None: (_load_sink, "SINK.json"),
        Mapping[str, str]: (json.loads, "JSON"),
        datetime | None: (_parse_timestamp, "TIME"),
        DataType: (_load_avro_schema, "SCHEMA.avsc"),
        StructType: (_load_avro_schema, "SCHEMA.avsc"),
    }
    parser.set_defaults(job=job)
    for field in dataclasses.fields(job):
        if field.type in converters:
            converter, metavar = converters[field.type]
            required = field.default is field.default_factory is dataclasses.MISSING
            option = "--" + field.name.replace("_", "-")
            parser.add_argument(
                option, type=converter, metavar=metavar, required=required
            )
    parser.add_argument(
        "--every",
        help='keep running, e.g. "10 seconds"; by default stop when caught up',
    )
    parser.add_argument(
        "--kafka",
        type=_load_json,
        help="JSON file of client properties; source is a topic",
    )
    parser.add_argument(
        "--encoding", choices=["avro", "json"], help="of the topic's values"
    )
    parser.add_argument(
        "--value-schema",
        type=_load_avro_schema,
        help="Avro schema of the topic's values",
    )
