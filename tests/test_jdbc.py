"""JDBC sources and sinks, tested against Spark's bundled embedded Derby database, which opens no port."""

import json
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from floorpulse.cli import main
from floorpulse.sources.jdbc import Database, JdbcTable, Poller
from floorpulse.sources.schemas import ALARM_RULE_POLLS_SCHEMA
from floorpulse.storage.tables import AppendTable
from floorpulse.streaming.alarms import AlarmJob
from floorpulse.streaming.readings import ReadingsJob
from tests.compare import assert_same_rows
from tests.rows import MINUTE, Landing, arrival, at, limit, reading, report


@pytest.fixture
def database(spark):
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    execute(
        spark, database, "CREATE TABLE loads (batch_label VARCHAR(200) PRIMARY KEY)"
    )
    return database


def execute(spark, database, *statements):
    with database.transaction(spark) as statement:
        for sql in statements:
            statement.execute(sql)


def test_jdbc_sink_applies_column_mapping(spark, database, tmp_path):
    columns = (
        "uuid VARCHAR(40), device_code VARCHAR(40), machine_state VARCHAR(9), active_energy DOUBLE, "
        "production INT, createtime TIMESTAMP"
    )
    execute(spark, database, f"CREATE TABLE readings ({columns})")
    source = Landing(tmp_path, "telemetry_batches").add(
        [arrival(0, batch=[report(5), report(5)])]
    )
    sink = JdbcTable(
        database, "readings", "loads", columns={"create_time": "createtime"}
    )
    ReadingsJob(
        spark, source.path, tmp_path / "target", tmp_path / "progress", readings=sink
    ).run()
    stored_df = database.query(spark, "SELECT * FROM readings")
    assert_same_rows(stored_df, [("E1-5", "D1", "1", 1.0, 0, at(5))] * 2)


def test_cli_reads_jdbc_sink_and_condition_from_files(spark, database, tmp_path):
    execute(
        spark,
        database,
        "CREATE TABLE alarm_log (logged_at TIMESTAMP, payload VARCHAR(2000))",
    )
    sink_config_path = tmp_path / "log.json"
    sink_config_path.write_text(
        json.dumps({"url": database.url, "table": "alarm_log", "ledger": "loads"})
    )
    options = {
        "source": Landing(tmp_path, "point_readings")
        .add([reading(1, 9.0), reading(2, 1.0)])
        .path,
        "rule-polls": Landing(tmp_path, "alarm_rule_polls").add([limit(0, 10.0)]).path,
        "target": tmp_path / "target",
        "progress": tmp_path / "progress",
        "condition": "point_value > 0.8 * upper_limit",
        "log": sink_config_path,
    }
    (tmp_path / "job.args").write_text(
        "".join(f"--{name}={value}\n" for name, value in options.items())
    )
    main(["stream", "alarms", f"@{tmp_path}/job.args"], spark)
    assert database.query(spark, "SELECT * FROM alarm_log").count() == 1


def test_batch_insert_is_atomic_and_idempotent(spark, database):
    execute(spark, database, "CREATE TABLE numbers (id BIGINT CHECK (id < 5))")
    sink = JdbcTable(database, "numbers", "loads")
    with pytest.raises(Py4JJavaError):
        sink.append(spark.range(9), "first")
    sink.append(spark.range(3), "first")
    sink.append(spark.range(3), "first")
    assert_same_rows(database.query(spark, "SELECT * FROM numbers"), [(0,), (1,), (2,)])
    assert (
        database.query(
            spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).count()
        == 2
    )


def test_polled_rules_trigger_alarms_and_failed_poll_is_skipped(
    spark, database, tmp_path
):
    execute(
        spark,
        database,
        "CREATE TABLE rules (point_id VARCHAR(40), upper_limit DECIMAL(6, 1), note VARCHAR(9))",
        "INSERT INTO rules VALUES ('E1|TEMP', 10, NULL)",
        "CREATE TABLE alarm_log (logged_at TIMESTAMP, payload VARCHAR(2000))",
    )
    string_columns = "note AS alarm_system, note AS alarm_id, note AS alarm_id_name, note AS alarm_level"
    sql = f"SELECT point_id, upper_limit, {string_columns} FROM rules"
    poller = Poller(
        database, sql, ALARM_RULE_POLLS_SCHEMA, AppendTable(spark, tmp_path / "polls")
    )
    assert poller.poll(spark, at(0))
    execute(spark, database, "UPDATE rules SET upper_limit = 5")
    assert poller.poll(spark, at(5 * MINUTE))
    execute(spark, database, "DROP TABLE rules")
    assert not poller.poll(spark, at(10 * MINUTE))

    source = Landing(tmp_path, "point_readings").add(
        [reading(minute * MINUTE, 7.0) for minute in (1, 6, 11)]
    )
    log = JdbcTable(database, "alarm_log", "loads")
    job_dirs = tmp_path / "target", tmp_path / "progress"
    job = AlarmJob(
        spark, source.path, *job_dirs, rule_polls=tmp_path / "polls", log=log
    )
    assert job.run().outbound.read().count() == 2
    assert_same_rows(
        database.query(spark, "SELECT payload FROM alarm_log"), job.outbound.read()
    )
