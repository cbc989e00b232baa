"""Test queries against hand-computed results on small inputs, focusing on boundary conditions."""

import math
from datetime import datetime
from decimal import Decimal
from hashlib import md5
from itertools import count
from typing import NamedTuple

import pytest

from floorpulse.plans.catalog import discover_queries
from tests.compare import assert_same_rows
from tests.rows import (
    HOUR,
    MINUTE,
    SECOND,
    T0,
    alarm,
    arrival,
    at,
    limit,
    listed,
    message,
    meter,
    make_poll_row,
    reading,
    report,
    time_text,
    write_tables,
)
from tests.threads import run_checks_concurrently

OFF, RUNNING, IDLE, FAULT, SETUP = range(5)
TODAY, YESTERDAY = at(0).date(), at(-1).date()


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def batch(*reports):
    return {"telemetry_batches": [arrival(0, batch=list(reports))]}


def make_state_reports(device, states_by_minute):
    return [
        report(minute * MINUTE, device, state)
        for minute, state in states_by_minute.items()
    ]


def metered(
    minute, kwh, units=0, device="E1", state=RUNNING, plant="P1", **measurements
):
    meters = [meter(activeEnergy=kwh, **measurements)]
    return report(
        minute * MINUTE, device, state, units, tags={"plant_code": plant}, meters=meters
    )


def alarms(*seconds_and_ids):
    return {
        "alarm_records": [
            alarm(second * SECOND, alarm_id) for second, alarm_id in seconds_and_ids
        ]
    }


def make_maintenance_tables(*minutes_and_kinds):
    events = [
        {"device_eam_code": "E1", "started_at": at(m * MINUTE), "kind": kind}
        for m, kind in minutes_and_kinds
    ]
    return {"maintenance_events": events}


def series(values_by_ms, point="TEMP"):
    return [
        reading(ms, float(value), point=point)
        for ms, value in dict(values_by_ms).items()
    ]


def make_limit_check_tables(values_by_ms):
    return {
        "point_readings": series(values_by_ms),
        "alarm_rule_polls": [limit(0, 10.0)],
    }


def make_hash_poll_rows(ms, key, **fields):
    return [
        make_poll_row(ms, hash_key=key, field_name=name, field_value=value)
        for name, value in fields.items()
    ]


def named(ms=0, name="R", **fields):
    return make_poll_row(ms, equipment="E1", unique_id="TEMP", rule_name=name, **fields)


def make_controller_message(ms, controller_code, device="E1"):
    return message(ms, tags={"device_eam_code": device, "device_code": controller_code})


def find_colliding_controller_codes():
    codes_by_hash_prefix = {}
    for code in map("D{}".format, count()):
        if (
            existing_code := codes_by_hash_prefix.setdefault(
                md5(code.encode()).hexdigest()[:6], code
            )
        ) != code:
            return existing_code, code


TWIN, OTHER_TWIN = find_colliding_controller_codes()

ALARM_TIMES = [time_text(SECOND), str(T0 + 1999), "2023-02-29 00:00:00", ""]


# A state carries forward across a 30-minute gap but not a 31-minute gap. One interval spans midnight.
SHIFT = batch(
    *make_state_reports(
        "E1", {-10: RUNNING, 20: FAULT, 35: FAULT, 50: RUNNING, 81: FAULT}
    )
)

# E1's counters increase, miss a value, reset and increase again: 5 kWh and 7 units. E2 uses 5 kWh for 3 units.
COUNTERS = batch(
    *[
        metered(0, 10.0, 1),
        metered(30, 12.0, 4, state=IDLE),
        metered(59, math.nan, None),
        metered(60, 13.0, 6),
    ],
    *[metered(70, 1.0, 0), metered(101, 3.0, 2), metered(0, 0.0, 0, "E2", plant="P2")],
    metered(40, 5.0, 3, "E2", plant="P2"),
)

CASES = {
    "incident_root_causes": Case(
        batch(
            *make_state_reports("E1", {0: RUNNING}),
            *make_state_reports("E2", {0: RUNNING, 35: FAULT, 36: FAULT}),
        )
        | alarms((30 * 60, "HOT"), (40 * 60 + 1, "JAM"))
        | make_limit_check_tables(
            {**{minute * MINUTE: minute % 2 for minute in range(25)}, 25 * MINUTE: 99}
        ),
        "start_time end_time excursions alarms faults spread origin_device origin_kind origin_detail",
        [
            (
                at(25 * MINUTE),
                at(35 * MINUTE),
                1,
                1,
                1,
                True,
                "E1",
                "excursion",
                "TEMP",
            ),
            (
                at(40 * MINUTE + SECOND),
                at(40 * MINUTE + SECOND),
                0,
                1,
                0,
                False,
                "E1",
                "alarm",
                "JAM",
            ),
        ],
    ),
    "line_bottlenecks": Case(
        batch(
            *make_state_reports(
                "E1", {-10: RUNNING, 10: SETUP, 30: IDLE, 50: RUNNING, 70: OFF}
            ),
            *make_state_reports("E2", {20: FAULT, 40: IDLE, 60: RUNNING, 80: IDLE}),
            *make_state_reports("E3", {0: RUNNING, 25: OFF}),
        ),
        "day device_eam_code bottleneck_ms share",
        [
            (YESTERDAY, "E1", 10 * MINUTE, 1.0),
            (TODAY, "E1", 50 * MINUTE, 5 / 7),
            (TODAY, "E2", 20 * MINUTE, 2 / 7),
        ],
    ),
    "line_fault_overlaps": Case(
        batch(
            *make_state_reports("E1", {0: FAULT, 20: OFF}),
            *make_state_reports("E2", {10: FAULT, 30: OFF}),
            *make_state_reports("E3", {20: FAULT, 25: OFF}),
        ),
        "start_time end_time peak_devices",
        [(at(10 * MINUTE), at(25 * MINUTE), 2)],
    ),
    "machine_state_runs": Case(
        SHIFT,
        "end_time machinestatus reports",
        [
            (at(m * MINUTE), *rest)
            for m, *rest in [
                (20, RUNNING, 1),
                (50, FAULT, 2),
                (50, RUNNING, 1),
                (81, FAULT, 1),
            ]
        ],
    ),
    "daily_utilization": Case(
        SHIFT,
        "day observed_ms utilization",
        [(YESTERDAY, 10 * MINUTE, 1.0), (TODAY, 50 * MINUTE, 0.4)],
    ),
    "failure_repair_times": Case(
        SHIFT, "failures mtbf_hours mttr_hours", [(2, 0.25, 0.25)]
    ),
    "service_cycles": Case(
        SHIFT
        | make_maintenance_tables(
            (0, "service"),
            (5, "inspection"),
            (15, "service"),
            (40, "service"),
            (40, "repair"),
        ),
        "start_time ended_with running_hours",
        [(at(0), "service", 15 / 60), (at(15 * MINUTE), "repair", 5 / 60)],
    ),
    "status_bit_edges": Case(
        batch(
            *[
                report(ms, flags=flags)
                for ms, flags in enumerate([1, None, -(2**31), 1])
            ]
        ),
        "bit set_reports switched_on switched_off",
        [(0, 2, 1, 1), (31, 1, 1, 1)],
    ),
    "meter_hourly_usage": Case(
        COUNTERS,
        "device_eam_code hour_start energy_kwh energy_resets",
        [("E1", at(0), 2.0, 0), ("E1", at(HOUR), 3.0, 1), ("E2", at(0), 5.0, 0)],
    ),
    "daily_production": Case(
        COUNTERS,
        "device_eam_code units reports resets",
        [("E1", 7, 5, 1), ("E2", 3, 2, 0)],
    ),
    "energy_per_unit": Case(
        COUNTERS,
        "plant_code kwh_per_unit fleet_kwh_per_unit",
        [("P1", 5 / 7, 1.0), ("P2", 5 / 3, 1.0)],
    ),
    "energy_by_state": Case(
        COUNTERS,
        "machinestatus energy_kwh share",
        [(RUNNING, 3.0, 1.0), (IDLE, 0.0, 0.0)],
    ),
    "plant_rollup": Case(
        COUNTERS,
        "level plant_code devices units",
        [
            (level, *plant)
            for level in ("line", "shop", "plant")
            for plant in (("P1", 1, 7), ("P2", 1, 3))
        ]
        + [("base", "", 2, 10), ("total", "", 2, 10)],
    ),
    "top_energy_devices": Case(
        batch(
            *[
                metered(m, m * kwh, device=f"E{n}")
                for n, kwh in enumerate([1, 2, 1, 0, 1, 1, 1])
                for m in (0, 1)
            ]
        ),
        "rank device_eam_code",
        [(1, "E1"), (2, "E0"), (3, "E2"), (4, "E4"), (5, "E5")],
    ),
    "peak_demand": Case(
        batch(
            *[
                metered(minute, 0.0, totalActivePower=kw)
                for minute, kw in {0: 2.0, 14: 6.0, 15: 5.0, 30: 2.0}.items()
            ],
            metered(1, 0.0, device="E2", totalActivePower=1.0),
        ),
        "peak_start peak_kw mean_kw load_factor",
        [(at(0), 5.0, 4.0, 0.8)],
    ),
    "power_quality_daily": Case(
        batch(
            *[
                metered(
                    m,
                    0.0,
                    voltageL1L2=360.0 - m,
                    voltageL2L3=math.inf,
                    voltageL3L1=400.0,
                )
                for m in (0, 1)
            ]
        ),
        "entries min_voltage max_voltage sags",
        [(2, 359.0, 400.0, 1)],
    ),
    "alarm_suppression": Case(
        make_limit_check_tables({0: 11, HOUR: 10, 10 * HOUR - 1: 15, 10 * HOUR: 12}),
        "start_time suppressed peak_value",
        [(at(0), 1, 15.0), (at(10 * HOUR), 0, 12.0)],
    ),
    "alarm_episodes": Case(
        make_limit_check_tables(
            {0: 11, 9 * HOUR: 13, 9 * HOUR + 1: math.nan, 10 * HOUR: 10, 11 * HOUR: 12}
        ),
        "raised_at cleared_at breaches peak_value",
        [(at(0), at(10 * HOUR), 2, 13.0), (at(11 * HOUR), None, 1, 12.0)],
    ),
    "alarm_machine_state": Case(
        batch(report(0, state=SETUP))
        | alarms((-1, "EARLY"), (0, "AT"), (1800, "LAST"), (1801, "STALE")),
        "alarm_id machinestatus",
        [("EARLY", None), ("AT", SETUP), ("LAST", SETUP), ("STALE", None)],
    ),
    "alarm_lookback": Case(
        make_limit_check_tables(
            {MINUTE - 1: 99, MINUTE: 8, 6 * MINUTE: 2, 6 * MINUTE + 1: 99}
        )
        | alarms((360, "A"), (3600, "B")),
        "alarm_id samples mean_value max_value last_value",
        [("A", 2, 5.0, 8.0, 2.0)],
    ),
    "alarm_pareto": Case(
        alarms((0, "C"), (0, "C"), (60, "C"), (121, "C"), (0, "B"), (0, "A")),
        "rank alarm_id alarms chatter cumulative_share",
        [(1, "C", 3, 1, 0.6), (2, "A", 1, 0, 0.8), (3, "B", 1, 0, 1.0)],
    ),
    "alarm_floods": Case(
        alarms(*[(second, "A") for second in (*range(9), 599, 600, 602)]),
        "start_time end_time alarms peak_load",
        [(at(599 * SECOND), at(600 * SECOND), 2, 10)],
    ),
    "alarm_followers": Case(
        alarms((0, "A"), (0, "C"), (59, "B"), (60, "B"), (200, "A"), (261, "B")),
        "first_alarm_id next_alarm_id followed confidence",
        [("A", "B", 1, 0.5), ("C", "B", 1, 1.0)],
    ),
    "alarm_periods": Case(
        {
            "alarm_records": [
                alarm(HOUR),
                alarm(0),
                alarm(0, alarm_time=str(T0 + MINUTE)),
            ]
        },
        "start_time end_time",
        [(time_text(0), time_text(10 * HOUR))],
    ),
    "normalize_alarm_times": Case(
        {"alarm_records": [alarm(0, alarm_time=text) for text in ALARM_TIMES] * 2},
        "time_text epoch_millis",
        [
            (time_text(SECOND), str(T0 + 1000)),
            (time_text(SECOND), str(T0 + 1999)),
            ("", ""),
            ("", ""),
        ],
    ),
    "fill_alarm_times": Case(
        {"alarm_records": [alarm(5999, alarm_time=text) for text in ALARM_TIMES]},
        "event_ms filled",
        [(T0 + 1000, False), (T0 + 1999, False), (None, False), (T0 + 5000, True)],
    ),
    "muted_alarms": Case(
        alarms((0, "A"), (1, "A"), (2, "A"))
        | {
            "hash_polls": make_hash_poll_rows(
                0,
                "mute:E1",
                startTime=time_text(1000),
                endTime=time_text(2000),
                reason="work",
            )
        },
        "alarm_at muted reason",
        [(at(0), False, None), (at(1000), True, "work"), (at(2000), False, None)],
    ),
    "named_rule_hits": Case(
        {
            "point_readings": series({-1: 99, 0: 10, 1: 11, 2: 0, 5: 11, 6: -1}),
            "named_rule_polls": [
                named(upper_limit=Decimal(10)),
                named(5, lower_limit=Decimal(0)),
            ],
        },
        "point_value side limit_value",
        [(11.0, "high", Decimal("10.00")), (-1.0, "low", Decimal("0.00"))],
    ),
    "alarm_rule_refresh": Case(
        {
            "alarm_rule_polls": [
                limit(1, 5.0),
                limit(1, None),
                limit(0, 7.0),
                limit(0, 8.0, None),
            ]
        },
        "point_id upper_limit in_last_poll",
        [("E1|TEMP", None, True), ("", 8.0, False)],
    ),
    "whitelist_refresh": Case(
        {"whitelist_polls": [listed(0), listed(0), listed(1, point=None), listed(2)]},
        "whitelist_key first_polled_at polls in_last_poll",
        [("whiteList:E1:TEMP", at(0), 2, True), ("whiteList:E1:", at(1), 1, False)],
    ),
    "hash_snapshot": Case(
        {
            "hash_polls": make_hash_poll_rows(0, "K", gone="1")
            + make_hash_poll_rows(1, "K", a="", Z="2")
            + make_hash_poll_rows(0, "OLD", x="3")
        },
        "hash_key field_names field_values in_last_poll",
        [("K", ["Z", "a"], ["2", ""], True), ("OLD", ["x"], ["3"], False)],
    ),
    "calibrated_readings": Case(
        {
            "point_readings": series(enumerate([10] * 4)),
            "hash_polls": make_hash_poll_rows(
                1, "calib:E1|TEMP", gain="2", offset="-0.5", unit="C"
            )
            + make_hash_poll_rows(2, "calib:E1|TEMP", offset="1")
            + make_hash_poll_rows(3, "calib:E1|TEMP", gain="1e1"),
        },
        "calibrated_at unit calibrated_value",
        [
            (None, None, 10.0),
            (at(1), "C", 19.5),
            (at(2), None, 11.0),
            (at(3), None, None),
        ],
    ),
    "alarm_rule_history": Case(
        {
            "alarm_rule_polls": [
                limit(0, 5.0),
                limit(1, 5.0),
                limit(2, None),
                limit(3, 1.0, None),
                limit(4, None),
            ]
        },
        "valid_from valid_to upper_limit ended_by",
        [
            (at(0), at(2), 5.0, "edited"),
            (at(2), at(3), None, "deleted"),
            (at(4), None, None, None),
        ],
    ),
    "alarm_rule_coverage": Case(
        {
            "point_readings": [
                reading(0, None, point=p, collection_point_set=s)
                for p, s in zip("ABC", ["", "10", "1"])
            ],
            "alarm_rule_polls": [
                limit(0, 1.0, "E1|C"),
                *[limit(1, 1.0, f"E1|{point}") for point in "AABD"],
            ],
        },
        "point_id readings status",
        [
            ("E1|A", 1, "covered"),
            ("E1|B", 1, "filtered_out"),
            ("E1|C", 1, "no_rule"),
            ("E1|D", 0, "no_readings"),
        ],
    ),
    "alarm_rule_backtest": Case(
        {
            "point_readings": series({-1: 21, 0: 10, 1: 20, 2: 21, 3: math.inf, 5: 15}),
            "alarm_rule_polls": [limit(0, 10.0), limit(5, 20.0)],
        },
        "old_alarms new_alarms gained lost",
        [(2, 2, 1, 1)],
    ),
    "whitelist_impact": Case(
        {
            "device_messages": [message(ms) for ms in range(6)],
            "whitelist_polls": [listed(1, point="temp"), listed(3), listed(4, "E2")],
        },
        "point kept blanked dropped",
        [("TEMP", 3, 2, 1)],
    ),
    "rule_hour_spans": Case(
        {
            "named_rule_polls": [
                named(valid_from=time_text(0), span_hours=span, direction=direction)
                for span, direction in [
                    ("0.01", "after"),
                    ("-1.51", "befour"),
                    ("1", "before"),
                    ("1e1", "after"),
                ]
            ]
        },
        "shifted_time",
        [(time_text(0),), (time_text(90 * MINUTE),), (None,), (None,)],
    ),
    "rule_review_dates": Case(
        {
            "named_rule_polls": [
                named(
                    valid_from="2024-01-31 00:00:00",
                    review_unit=unit,
                    review_count=review_count,
                )
                for unit, review_count in [("MONTH", 1), ("DAY", 39), ("YEAR", 7976)]
            ]
        },
        "review_at overdue",
        [(datetime(2024, 2, 29), True), (at(0), False), (None, None)],
    ),
    "rule_age_days": Case(
        {
            "named_rule_polls": [
                named(ms, valid_from=time_text(-HOUR))
                for ms in (-HOUR - 1, 23 * HOUR - 1, 23 * HOUR)
            ]
        },
        "age_days",
        [(None,), (0,), (1,)],
    ),
    "stream_device_state": Case(
        batch(
            report(5, state=FAULT),
            report(5, state=IDLE, production=None),
            report(4, production=9),
        ),
        "report_time machinestatus production",
        [(at(5), IDLE, None)],
    ),
    "stream_silent_devices": Case(
        {
            "telemetry_batches": [
                arrival(ms, batch=[report(0, device)])
                for ms, device in [
                    (0, "E1"),
                    (0, "E2"),
                    (HOUR, "E1"),
                    (2 * HOUR + 1, "E1"),
                ]
            ]
        },
        "device_eam_code heard_again silent_ms",
        [("E1", at(2 * HOUR + 1), HOUR + 1), ("E2", None, 2 * HOUR + 1)],
    ),
    "point_resample": Case(
        {"point_readings": series({20 * SECOND: 0, MINUTE: 8, 6 * MINUTE + 1: 99})},
        "grid_time held_value linear_value",
        [(at(30 * SECOND), 0.0, 2.0), (at(MINUTE), 8.0, 8.0)],
    ),
    "point_time_weighted": Case(
        {"point_readings": series({0: 2, 59 * MINUTE: 8})},
        "hour_start covered_ms weighted_mean",
        [(at(0), 6 * MINUTE, 3.0), (at(HOUR), 4 * MINUTE, 8.0)],
    ),
    "point_rolling_outliers": Case(
        {
            "point_readings": series(enumerate([-1, 1] * 10 + [5]))
            + series(enumerate([-1, 1] * 10 + [4.1]), "NEAR")
            + series(enumerate([0] * 20 + [99]), "FLAT")
            + series(enumerate([-1, 1] * 9 + [0, 99]), "SHORT")
        },
        "collection_point_code baseline_mean z_score",
        [("TEMP", 0.0, 5 / math.sqrt(20 / 19))],
    ),
    "stuck_sensors": Case(
        {
            "point_readings": series(enumerate([1] * 9 + [2] * 10 + [3]))
            + series(enumerate([0] * 10 + [1]), "DOOR")
        },
        "start_time end_time stuck_value samples",
        [(at(9), at(18), 2.0, 10)],
    ),
    "duplicate_deliveries": Case(
        {
            "point_readings": [
                reading(0, value, arrived=ms)
                for ms, value in enumerate([math.nan, None] * 2)
            ]
            + [reading(1, 1.0), reading(2, 1.0, uuid=""), reading(2, 1.0, uuid="")]
        },
        "deliveries versions spread_ms",
        [(4, 2, 3)],
    ),
    "stream_dedup": Case(
        {
            "point_readings": [
                reading(0, 1.0, arrived=2),
                reading(0, 2.0, arrived=1),
                reading(0, 3.0, arrived=1),
            ]
            + [reading(0, 4.0, arrived=ms, uuid="") for ms in (0, HOUR, HOUR + 1)]
        },
        "point_value",
        [(2.0,), (4.0,), (4.0,)],
    ),
    "lateness_tuning": Case(
        {
            "device_messages": [
                message(MINUTE),
                message(0, arrived=MINUTE),
                message(29_999, arrived=MINUTE + 1),
            ]
        },
        "allowance_seconds dropped",
        [(0, 1), (10, 1), (30, 1), (60, 0), (300, 0), (3600, 0)],
    ),
    "row_key_collisions": Case(
        {
            "device_messages": [make_controller_message(ms, TWIN) for ms in (0, 1, 1)]
            + [make_controller_message(0, OTHER_TWIN), message(0)]
        },
        "device_code codes row_keys contested_keys",
        [(TWIN, 2, 2, 1), (OTHER_TWIN, 2, 1, 1)],
    ),
    "archive_column_drift": Case(
        {
            "device_messages": [
                message(0, {"op_code": text}, tags={"opCode": "7"})
                for text in ("-1.5", "1.", None)
            ]
        },
        "source wide_column numeric_entries blank_entries collides",
        [("tags", "OPCODE", 3, 0, True), ("metrics.process", "OPCODE", 1, 1, True)],
    ),
    "feed_reconciliation": Case(
        batch(report(0), report(0, "e9"))
        | {
            "device_messages": [message(0, device=" e1")],
            "whitelist_polls": [listed(0), listed(1, "E2")],
        },
        "device_eam_code reports messages whitelisted likely_code",
        [
            ("E1", 1, 0, False, None),
            ("e9", 1, 0, False, None),
            (" e1", 0, 1, False, "E1"),
            ("E2", 0, 0, True, None),
        ],
    ),
    "device_identity_groups": Case(
        batch(report(0, "E2"))
        | {
            "device_messages": [
                make_controller_message(0, "D1"),
                make_controller_message(0, "E1", "E3"),
            ]
        },
        "code group_id assets controllers",
        [
            ("E1", "E1", 2, 1),
            ("E2", "E1", 2, 1),
            ("D1", "E1", 2, 1),
            ("E3", "E3", 1, 1),
            ("E1", "E3", 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def check_query(name):
        tables, columns, expected = CASES[name]
        result_df = discover_queries()[name](
            spark, str(write_tables(data_dirs[name], **tables))
        )
        assert_same_rows(result_df.select(*columns.split()), expected)

    yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    outcomes[name].result()
