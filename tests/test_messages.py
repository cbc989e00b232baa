"""Message standardization, whitelist filtering and wide rows tested against hand-computed values."""

from floorpulse.operators.messages import (
    apply_whitelist,
    build_device_whitelist,
    standardize,
)
from floorpulse.operators.wide_rows import to_wide_rows, wide_columns
from floorpulse.sources.schemas import REPORT_SCHEMA, TEXT, struct_type
from tests.rows import T0, create_df, listed, message


def make_standard_records(spark, *messages):
    return standardize(create_df(spark, "device_messages", list(messages)))


def test_point_in_two_groups_is_listed_twice_and_keeps_last_value(spark):
    row = make_standard_records(
        spark, message(0, metrics={"g1": {"x": "1"}, "g2": {"x": "2", "größe": "3"}})
    ).first()
    assert (row.metrics, row.points) == ({"x": "2", "größe": "3"}, ["X", "X", "GRÖSSE"])


def test_whitelist_blanks_unlisted_points_and_drops_unlisted_devices(spark):
    whitelist = build_device_whitelist(
        create_df(spark, "whitelist_polls", [listed(0), listed(0, "E3", "temp")])
    )
    input_df = make_standard_records(
        spark,
        message(1, {"temp": "5", "activeEnergy": "9"}),
        message(2, {"rpm": "1"}),
        message(3, {"temp": "5"}, device="E2"),
        message(4, {"temp": "5"}, device="E3"),
        message(-1, {"temp": "5"}),
    )
    filtered_df = (
        apply_whitelist(input_df, whitelist)
        .orderBy("ts_ms")
        .select("metrics", "points", "blanked")
    )
    assert filtered_df.collect() == [
        ({"temp": "5", "activeEnergy": ""}, ["TEMP"], 1),
        ({"rpm": ""}, [], 1),
        ({"temp": ""}, [], 1),
    ]


def test_tags_override_points_with_same_wide_column_name(spark):
    input_message = message(
        0,
        {"op_code": "1", "Oil_Pressure": "6"},
        tags={"op_code": "2", "device_code": "D1"},
    )
    schema = struct_type(
        timestamp=TEXT, more=struct_type(op_code=TEXT, air=TEXT, oilPressure=TEXT)
    )
    assert to_wide_rows(
        make_standard_records(spark, input_message), schema, keep=[]
    ).first().asDict() == {
        "rowkey": f"4A4079|{T0}",
        "timestamp": "2024-03-10 00:00:00",
        "opcode": "2",
        "air": "",
        "oilpressure": "6",
    }


def test_array_field_maps_to_single_wide_column():
    assert wide_columns(REPORT_SCHEMA)[-4:] == [
        "machinestatus",
        "userstatus",
        "production",
        "meters",
    ]
