"""Small random tables that cover the edge cases the source feeds may contain.

All data here, including the corrupted strings and bytes, is synthetic. Timestamps fall on a coarse
grid with up to a millisecond of jitter, so ties and exact boundary values are common; the data is
skewed, with a third of the rows on one device; and every nullable field is sometimes null or invalid.
"""

import json
import math
from decimal import Decimal
from random import Random

from pyspark.sql.types import ArrayType

from floorpulse.sources.schemas import REPORT_SCHEMA
from tests import rows
from tests.rows import HOUR, MINUTE, SECOND, T0

DEVICES = ["E1", "E1", "E2", "E3", "E4", "机5"]
EDGE_CASE_DEVICES = [None, "", "e1", " E2 ", "E1|TEMP"]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    T0 // 1000,
    2**63 - 1,
    -(2**63),
    10**13,
    10**12 - 1,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_TIME_STRINGS = [
    *(
        None,
        "",
        "null",
        " ",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-03-10 24:00:00",
    ),
    *(
        "2024-03-10 02:30:00\n",
        " 2024-03-10 02:30:00",
        "2024-3-10 2:30:00",
        "0171002880000",
    ),
    *("1969-12-31 23:59:59", "1582-10-10 00:00:00"),
]
# Two controller codes whose MD5 hashes share their first six digits.
COLLIDING_CODES = ["D621", "D3016"]
POLL_TIMES_MS = [5 * MINUTE, HOUR, 2 * HOUR, 9 * HOUR, 23 * HOUR, 25 * HOUR]

JSON_BODIES = [
    *(
        None,
        "",
        "42",
        "[]",
        "{}",
        "[{}]",
        '[1,{"a":1}]',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":1} x',
        '{"a":',
    ),
    '{"a":{"b":1},"c":[{"d":2},{"d":3}],"e":[1, 2.50],"t":"10:30","s":"","n":null,"o":{ }}',
    '[{"x":1e3,"y":{"x":null},"z":"{\\"x\\":-0.0,\\"w\\":\\"{}\\"}","k":true},{"x":9}]',
    '{"a":1,"b":{"a":2},"a":3,"l":[[{"q":"é"}]],"m":[{},{"r":1}],"p":"[{\\"u\\":1}]"}',
    '{"deep":' * 300 + '{"leaf":"\\u00b0C\\n"}' + "}" * 300,
]


class _EdgeCaseRandom(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.04):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def device(self) -> str | None:
        return self.mostly(self.choice(DEVICES), EDGE_CASE_DEVICES)

    def instant(self, step_ms: int, max_steps: int) -> int:
        """Return a time offset in milliseconds near one of a few whole hours, including midnight."""
        hour_ms = self.choice([2, 2, 12, 22, 24, 34]) * HOUR
        return (
            hour_ms
            + self.randint(-max_steps, max_steps) * step_ms
            + self.mostly(0, [-1, 1], 0.2)
        )

    def arrival(self, event_ms: int) -> float:
        delays = [
            10 * SECOND,
            40 * SECOND,
            5 * MINUTE,
            HOUR,
            HOUR + 0.001,
            3 * HOUR,
            0.5,
        ]
        return event_ms + self.mostly(0, delays, 0.3)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _EdgeCaseRandom(seed)
    alarms = [_random_alarm(rng) for _ in range(700)]
    whitelist = [
        rows.listed(
            rng.choice(POLL_TIMES_MS),
            rng.device(),
            rng.choice(["TEMP", "RPM", "temp", None]),
        )
        for _ in range(16)
    ]
    tables = {
        "point_readings": [_random_reading(rng) for _ in range(4000)],
        "telemetry_batches": [_random_batch(rng) for _ in range(300)],
        "avro_batches": [_random_batch_payload(rng) for _ in range(60)],
        "device_messages": [_random_message(rng) for _ in range(900)],
        "json_messages": [
            rows.arrival(0, body=body) for body in _random_json_bodies(rng)
        ],
        "alarm_records": alarms + rng.sample(alarms, 50),
        "whitelist_polls": [
            *whitelist,
            *whitelist[:3],
            rows.listed(HOUR, "E1", "ACTIVE_ENERGY"),
        ],
        "alarm_rule_polls": [_random_alarm_rule(rng) for _ in range(90)],
        "named_rule_polls": [_random_named_rule(rng) for _ in range(250)],
        "hash_polls": _random_hash_polls(rng),
        "avro_messages": [
            _random_encoded_message(rng, rows.sent_message) for _ in range(300)
        ],
        "avro_points": [
            _random_encoded_message(
                rng, rows.sent_point, rng.sample([99.0, 0.0, *EDGE_CASE_NUMBERS], 2)
            )
            for _ in range(300)
        ],
        "maintenance_events": [
            _random_maintenance_event(rng, event_id) for event_id in range(150)
        ],
    }
    for message in tables["json_messages"]:
        message["arrived_at"] = rows.at(rng.instant(10 * SECOND, 9))
    for table in tables.values():
        rng.shuffle(table)
    return tables


def _random_reading(rng: _EdgeCaseRandom) -> dict:
    event_ms = rng.instant(rng.choice([30 * SECOND, 30 * SECOND, 5 * MINUTE]), 12)
    point = rng.mostly(
        rng.choice(["TEMP", "RPM", "GUARD"]), [None, "", " ", "　", "温度"]
    )
    baseline = 10.0 * (event_ms > 13 * HOUR) + 6.0 * (event_ms > 30 * HOUR)
    typical_values = {
        "RPM": 7.0 if event_ms < 20 * HOUR else rng.gauss(0, 3),
        "GUARD": rng.choice([0.0, -0.0, 1.0]),
    }
    value = rng.mostly(
        typical_values.get(point, round(baseline + rng.gauss(0, 1), 2)),
        [*EDGE_CASE_NUMBERS, 30.5],
        0.03,
    )
    row = rows.reading(
        event_ms,
        value,
        rng.device(),
        point,
        rng.mostly(rng.arrival(event_ms), [event_ms - HOUR]),
    )
    return row | {
        "uuid": rng.mostly(row["uuid"], [None, "", "shared"]),
        "ts_ms": rng.mostly(
            row["ts_ms"], [*EDGE_CASE_TIMESTAMPS, row["ts_ms"] + 8 * HOUR]
        ),
        "collection_point_set": rng.mostly("1", [None, "", "10", "３", "1 "], 0.1),
    }


def _random_meter(rng: _EdgeCaseRandom, event_ms: int) -> dict | None:
    typical_values = {
        "activeEnergy": event_ms // MINUTE * 0.25 + rng.choice([0, 0, 0.5, -40]),
        "air": float(event_ms // HOUR),
        "water": rng.choice([0.0, 2.5]),
        "voltageL1L2": rng.choice([359.5, 360.0, 401.0]),
        "voltageL2L3": 400.0,
        "voltageL3L1": 399.0,
        "totalActivePower": rng.choice([0.0, 2.0, 2.0, 7.5]),
        "powerFactorTotal": rng.random(),
        "unbalanceVoltage": rng.random(),
        "unbalanceCurrent": rng.random(),
    }
    measurements = {
        name: rng.mostly(value, EDGE_CASE_NUMBERS, 0.08)
        for name, value in typical_values.items()
    }
    meter = rows.meter(
        rng.mostly(rng.choice(["M1", "M2"]), [None, ""], 0.1), **measurements
    )
    return rng.mostly(meter, [None, meter | {"energy": None}])


def _random_batch(rng: _EdgeCaseRandom) -> dict:
    batch_ms = rng.instant(15 * MINUTE, 5)

    def random_report() -> dict | None:
        report_ms = batch_ms - rng.choice([0, 0, 10 * MINUTE, 30 * MINUTE])
        tags = {
            name: rng.mostly(name[:2], [None, "", "other"], 0.1)
            for name in (
                "plant_code",
                "proline_code",
                "product_code",
                "machinetype_code",
                "shop_code",
            )
        }
        device = rng.device()
        report = rows.report(
            report_ms,
            device,
            state=rng.mostly(rng.choice([0, 1, 1, 2, 3, 3, 3, 4]), [None, 99], 0.08),
            production=rng.mostly(
                report_ms // MINUTE, [None, 0, 2**31 - 1, -(2**31)], 0.1
            ),
            flags=rng.mostly(rng.randrange(300), [None, -1, -(2**31)], 0.1),
            tags=tags | {"device_code": rng.mostly(f"D-{device}", [None, ""])},
            meters=rng.mostly(
                [_random_meter(rng, report_ms) for _ in range(rng.randrange(4))], [None]
            ),
            timestamp=rng.mostly(T0 + report_ms, EDGE_CASE_TIMESTAMPS),
        )
        malformed_reports = [
            report | {name: None} for name in ("tags", "metrics", "uuid")
        ]
        return rng.mostly(report, [None, report | {"uuid": ""}, *malformed_reports])

    batch = [random_report() for _ in range(rng.randrange(6))]
    return rows.arrival(rng.arrival(batch_ms), batch=rng.mostly(batch, [None]))


def _random_batch_payload(rng: _EdgeCaseRandom) -> dict:
    reports = [
        rows.report(
            rng.randrange(HOUR),
            rng.choice(DEVICES),
            production=rng.choice([-7, 2**31 - 1]),
            meters=[rows.meter(activeEnergy=rng.choice([1.5, 9.0, math.nan]))]
            * rng.randrange(3),
        )
        for _ in range(rng.randrange(5))
    ]
    payload = rows.avro(reports, ArrayType(REPORT_SCHEMA), rng.choice([None, 2]))
    corrupt_payloads = [
        None,
        b"",
        payload[:-9],
        payload + b"\0",
        b"\0\0\0\0\1" + payload,
        b'[{"uuid":"x"}]',
    ]
    return rows.arrival(
        rng.randrange(HOUR), payload=rng.mostly(payload, corrupt_payloads, 0.3)
    )


def _random_encoded_message(rng: _EdgeCaseRandom, encode, *encode_args) -> dict:
    event_ms = rng.instant(10 * SECOND, 9)
    payload = encode(
        event_ms,
        *encode_args,
        rng.device(),
        timestamp=rng.mostly(T0 + event_ms, EDGE_CASE_TIMESTAMPS),
    )
    return rows.arrival(
        rng.arrival(event_ms),
        payload=rng.mostly(payload, [None, b"", payload[:-1], payload + b"\0"], 0.1),
    )


def _random_maintenance_event(rng: _EdgeCaseRandom, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "device_eam_code": rng.device(),
        "started_at": rng.mostly(rows.at(rng.instant(5 * MINUTE, 9)), [None]),
        "kind": rng.choice(["service", "repair", "inspection", "Service", None]),
    }


def _random_message(rng: _EdgeCaseRandom) -> dict:
    event_ms = rng.instant(10 * SECOND, 9)
    metric_names = [
        "temp",
        "Temp",
        "rpm",
        "activeEnergy",
        "active_energy",
        "op_code",
        "UU_ID",
        "湿度",
    ]

    def random_metric_group() -> dict | None:
        values = {
            name: rng.choice(["1", "-2.5", "1.", "", None])
            for name in rng.sample(metric_names, 3)
        }
        return rng.mostly(values, [None, {}], 0.1)

    row = rows.message(event_ms, device=rng.device(), arrived=rng.arrival(event_ms))
    device_code = rng.mostly(row["tags"]["device_code"], [None, *COLLIDING_CODES], 0.1)
    if row["tags"]["device_eam_code"] in ("E1", "E2"):
        row["tags"] |= {"device_code": device_code, "op_code": "OP10"}
    return row | {
        "uuid": rng.choice([None, "a", "b"]),
        "ts_ms": rng.mostly(row["ts_ms"], EDGE_CASE_TIMESTAMPS),
        "tags": rng.mostly(row["tags"], [None, {}]),
        "metrics": rng.mostly(
            {"first": random_metric_group(), "second": random_metric_group()},
            [None, {}],
        ),
    }


def _random_json_bodies(rng: _EdgeCaseRandom) -> list[str | None]:
    def random_body() -> str:
        point_fields = {
            "collection_point_code": rng.mostly("TEMP", ["", None, 7], 0.2),
            "collection_point_set": rng.choice(["1", 2, None, [1, 2]]),
            "value": rng.mostly(
                1.5, ["2e1", "+1", " 1", "1e999", True, None, "NaN"], 0.4
            ),
        }
        timestamp = rng.mostly(T0, [str(T0), T0 // 1000, float(T0), None], 0.3)
        point = rng.choice(
            [point_fields, [point_fields, {"value": 0}], json.dumps(point_fields)]
        )
        return json.dumps(
            {
                "timestamp": timestamp,
                "at": {"device_eam_code": rng.device()},
                "p": point,
            }
        )

    return [*JSON_BODIES, *JSON_BODIES[:3], *[random_body() for _ in range(80)]]


def _random_alarm(rng: _EdgeCaseRandom) -> dict:
    event_ms = rng.instant(MINUTE, 14)
    row = rows.alarm(
        event_ms,
        rng.mostly(rng.choice("ABCD"), [None, ""]),
        rng.device(),
        rng.arrival(event_ms),
    )
    return row | {
        "alarm_time": rng.mostly(
            rng.choice([row["alarm_time"], str(T0 + event_ms)]),
            EDGE_CASE_TIME_STRINGS,
            0.1,
        ),
        "rule_rowkey": rng.mostly(row["rule_rowkey"], [None, ""]),
        "record_id": rng.choice([None, "r"]),
    }


def _random_alarm_rule(rng: _EdgeCaseRandom) -> dict:
    point_id = rng.mostly(
        f"{rng.choice(DEVICES)}|{rng.choice(['TEMP', 'RPM'])}", [None, ""]
    )
    upper_limit = rng.mostly(0.5, [None, math.nan, 7.0, 10.0], 0.3)
    return rows.limit(
        rng.choice(POLL_TIMES_MS),
        upper_limit,
        point_id,
        alarm_level=rng.mostly("HIGH", [None], 0.2),
    )


def _random_named_rule(rng: _EdgeCaseRandom) -> dict:
    start_times = [
        "2024-01-31 10:00:00",
        "2020-02-29 23:30:00",
        "2024-03-10 02:30:00",
        "2024-03-09 01:00:00",
    ]
    return rows.make_poll_row(
        rng.choice(POLL_TIMES_MS),
        equipment=rng.device(),
        unique_id=rng.choice(["TEMP", "RPM", None]),
        rule_name=rng.choice(["warn", "a:b", "", None]),
        lower_limit=rng.choice(
            [None, Decimal("-0.50"), Decimal("7.00"), Decimal("0.00")]
        ),
        upper_limit=rng.choice([None, Decimal("0.10"), Decimal("10.25")]),
        valid_from=rng.mostly(rng.choice(start_times), EDGE_CASE_TIME_STRINGS, 0.2),
        span_hours=rng.choice(
            ["0.01", "-1.75", "1.15", "720", "99999999", "9" * 30, "1e2", ".5", None]
        ),
        direction=rng.choice(["after", "after", "befour", "before", None]),
        review_unit=rng.choice(["YEAR", "MONTH", "DAY", "HOUR", "day", None]),
        review_count=rng.choice([0, 1, -1, 13, -3000, 9000, 2**31 - 1, -(2**31), None]),
    )


def _random_hash_polls(rng: _EdgeCaseRandom) -> list[dict]:
    numeric_strings = ["2", "-0.5", "1.25", "1e2", ""]
    times = [rows.time_text(hours * HOUR) for hours in (0, 2, 12, 24, 40)]
    fields_by_key = {
        "calib:{}|TEMP": {
            "gain": numeric_strings,
            "offset": numeric_strings,
            "unit": ["°C", ""],
            "note": ["x"],
        },
        "mute:{}": {
            "startTime": [*times[:3], str(T0)],
            "endTime": times[2:],
            "reason": ["repair"],
        },
    }
    return [
        rows.make_poll_row(
            poll_ms,
            hash_key=key.format(device),
            field_name=name,
            field_value=rng.choice(values),
        )
        for poll_ms in POLL_TIMES_MS
        for device in sorted(set(DEVICES))
        for key, fields in fields_by_key.items()
        if rng.random() < 0.6
        for name, values in fields.items()
        if rng.random() < 0.8
    ]
