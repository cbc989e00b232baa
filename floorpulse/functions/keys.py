"""Fingerprint and key expressions for archives and rule stores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    substring,
    substring_index,
    unhex,
    when,
)

from floorpulse.functions.times import epoch_day
from floorpulse.functions.values import ColumnOrName, as_column, or_blank

PREFIX_DIGITS = 6


def fingerprint(text: ColumnOrName) -> Column:
    """Return the MD5 hash of the UTF-8 bytes as 32 upper-case hex digits."""
    return F.hex(unhex(md5(text)))


def format_device_key(device: ColumnOrName) -> Column:
    """Format a device ID for row keys, using the string `null` if it is missing."""
    return coalesce(device, lit("null"))


def key_prefix(
    device: ColumnOrName,
    feature: ColumnOrName | None = None,
    digits: int = PREFIX_DIGITS,
) -> Column:
    """Return the hash prefix of the device ID, or of `device|feature` if the feature is not blank."""
    hash_input = format_device_key(device)
    if feature is not None:
        feature = as_column(feature)
        hash_input = concat_ws("|", hash_input, when(feature.rlike(r"(?U)\S"), feature))
    return substring(fingerprint(hash_input), 1, digits)


def row_key(
    device: ColumnOrName,
    ts_ms: ColumnOrName,
    feature: ColumnOrName | None = None,
    digits: int = PREFIX_DIGITS,
) -> Column:
    """Build a `<prefix>|<epoch ms>` row key.

    The hash prefix distributes devices evenly and keeps each device's rows in a time-ordered range.
    If two devices' prefixes collide, rows in the same millisecond overwrite each other. Increase
    `digits` to make collisions less likely.
    """
    return concat(
        key_prefix(device, feature, digits), lit("|"), as_column(ts_ms).cast("string")
    )


def row_key_day(rowkey: ColumnOrName) -> Column:
    """Return the `epoch_day` of the timestamp in a row key."""
    return epoch_day(substring_index(rowkey, "|", -1).cast("long"))


def point_id(device: ColumnOrName, point: ColumnOrName) -> Column:
    """Build the `<device>|<point>` key of an alarm rule. The result is null if either part is null."""
    return concat(device, lit("|"), point)


def whitelist_key(equipment: ColumnOrName, point: ColumnOrName) -> Column:
    return _store_key("whiteList", equipment, point)


def rule_key(
    equipment: ColumnOrName, point: ColumnOrName, name: ColumnOrName
) -> Column:
    return _store_key("rule", equipment, point, name)


def _store_key(namespace: str, *parts: ColumnOrName) -> Column:
    return concat_ws(":", lit(namespace), *map(or_blank, parts))
