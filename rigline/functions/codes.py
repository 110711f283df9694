"""Code tables and scalar conversions of the telemetry domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highest tyre-sensor identifier that is a real sensor; 4294967293 and above
# are reserved "no sensor" sentinels.
SENSOR_ID_SENTINEL = 4294967293

# Payload cause codes (diag.header.payload_cause).
CAUSE_LABELS = {
    0: "UNDEFINED",
    1: "SCHEDULED",
    2: "POWER ON",
    3: "POWER OFF",
    4: "MOTION",
    5: "UNMOTION",
    6: "GNSS FIX",
    7: "REQUEST",
    8: "TPM",
    9: "DOOR",
    10: "MOVING",
    11: "SAFETY",
    12: "N/A",
    13: "N/A",
}

# Vehicle motion codes (diag.content.vehicle_motion).
MOTION_LABELS = {
    1: "STATIC",
    2: "TRIP",
    3: "UNPOWERED",
    4: "MODAL",
    5: "ABNORMAL",
    6: "N/A",
}

# Trip mode from vehicle motion; anything else is UNDEFINED.
TRIP_MODES = {2: "POWERED", 3: "BATTERY", 4: "MULTIMODAL"}

# Export trigger from payload cause; anything else is null.
TRIGGERS = {
    1: "TIMER",
    10: "TIMER",
    2: "IGNITION_ON",
    3: "IGNITION_OFF",
    4: "VEHICLE_MOTION_START",
    5: "VEHICLE_MOTION_END",
    6: "GPS_FIX",
    9: "TELL_TALE",
    11: "TELL_TALE",
}

# Transport type from vehicle motion; anything else is null.
TRANSPORTS = {2: "STANDARD", 3: "STANDARD", 4: "COMBINED", 0: "OMITTED", 1: "OMITTED", 5: "OMITTED", 6: "OMITTED"}


def at_least_two_digits(text: Column) -> Column:
    """Left-pad to two characters without cutting longer text (``lpad`` would cut it)."""
    return F.when(F.length(text) < 2, F.lpad(text, 2, "0")).otherwise(text)


def lower_hex(value: Column) -> Column:
    """Lower-case hexadecimal with at least two digits, as used for firmware and sensor ids."""
    return at_least_two_digits(F.lower(F.hex(value)))


def lookup(mapping: dict, key: Column, default=None) -> Column:
    """Literal map lookup that yields ``default`` for missing or null keys."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    value = F.try_element_at(m, key)
    return value if default is None else F.coalesce(value, F.lit(default))


def tyre_location(device_position: Column, sensor_index: Column) -> Column:
    """Hex tyre location '0xNN' of a receiver position (1-3) and sensor index (0-11)."""
    code = (device_position - 1) * 64 + F.floor(sensor_index / 4).cast("int") * 16 + sensor_index % 4
    valid = device_position.between(1, 3) & sensor_index.between(0, 11)
    return F.when(valid, F.concat(F.lit("0x"), F.lpad(F.upper(F.hex(code)), 2, "0")))


def valid_sensor(sensor: Column) -> Column:
    """A tyre sensor reading that counts: activated, communicating, real id."""
    return (
        (sensor["status"] == F.lit("activated"))
        & (sensor["com"] == 2)
        & (sensor["identifier"] > 0)
        & (sensor["identifier"] < F.lit(SENSOR_ID_SENTINEL))
    )


def battery_percent(level: Column, variant: str = "batch") -> Column:
    """Battery charge level (0-5) as a percentage, in one of four conventions.

    batch: 0 -> -1, above 5 -> null, else (level-1)*25.  stream: as batch but
    100 above 5.  status: batch floored at 0.  monitoring: level*20.
    """
    if variant == "monitoring":
        return (level * 20).cast("int")
    over = F.lit(100) if variant == "stream" else F.lit(None)
    batch = F.when(level == 0, F.lit(-1)).when(level > 5, over).otherwise((level - 1) * 25).cast("int")
    if variant == "status":
        return F.when(batch.isNotNull(), F.greatest(batch, F.lit(0)))
    if variant in ("batch", "stream"):
        return batch
    raise ValueError(f"unknown battery variant {variant!r}")


def firmware_release(version: Column) -> Column:
    """Decimal firmware version -> release text, e.g. 16843010 -> '10101/0.2'.

    The version in lower-case hex (at least two digits) with its last two
    digits written '/Y.Z'; null for non-integers and values <= 0.
    """
    v = F.when(version.rlike("^[0-9]+$"), F.regexp_replace(version, "^0+(?=.)", "").try_cast("bigint"))
    h = lower_hex(v)
    parts = "^(.*)(.)(.)$"
    text = F.concat(
        F.regexp_extract(h, parts, 1), F.lit("/"), F.regexp_extract(h, parts, 2), F.lit("."), F.regexp_extract(h, parts, 3)
    )
    return F.when(v > 0, text)


def counter_activations(n: Column) -> Column:
    """Number of activations of a transition counter (two transitions each)."""
    return F.floor(n / 2).cast("bigint")


def counter_state(n: Column) -> Column:
    """Current on/off state of a transition counter (odd = on)."""
    return (n % 2).cast("int")

