"""Declared schemas of the telemetry messages.

Position messages arrive as JSON with Portuguese wire names at the top level
and English snake_case names inside the payloads.  The payload structs are
declared once here and shared by the broker parser, the lake writer and the
tests, so no job ever infers a schema from data.  All schemas are DDL strings,
which ``from_json`` and ``DataFrameReader.schema`` accept directly.
"""

from __future__ import annotations

STAMP = "struct<date_time: string, epoch: bigint>"

HEADER = (
    "struct<session_number: bigint, owner_id: bigint, sender_id: bigint, payload_type: int, "
    "payload_version: int, payload_cause: int, payload_number: int, generation_number: int, "
    f"message_date_time: {STAMP}, message_arrival_date: {STAMP}>"
)

DIAG_CONTENT = (
    "struct<power_source: boolean, vehicle_motion: int, can_activity: int, can_load: int, "
    "battery_charge_level: int, battery_charge_state: int, scheduled_period: int, "
    "threshold_motion: int, threshold_unmotion: int, gnss_distance: bigint, battery_voltage: double, "
    "vehicle_voltage: double, battery_temperature: double, device_temperature: double, "
    "threshold_hdop: double, gnss_latitude: double, gnss_longitude: double, gnss_altitude: double, "
    "gnss_speed: double, gnss_heading: double, gnss_hdop: double, gnss_vdop: double, "
    f"gnss_date_time: {STAMP}>"
)

# The 18 braking-system transition counters, in payload order, without the
# "_counter" suffix.
EBS_COUNTERS = [
    "abs_active_towing", "abs_active_towed", "abs_off_road", "vdc_active_towing",
    "vdc_active_towed", "rop_system", "yc_system", "brake_light", "service_brake",
    "auto_towed_veh_brake", "supply_line_braking", "loading_ramp", "red_warning_signal",
    "amber_warning_signal", "brake_lining", "brake_temperature_status",
    "veh_electrical_supply", "veh_pneumatic_supply",
]

EBS_MEASURES = [
    "axle_load_sum", "brake_lining", "brake_temperature", "lateral_acc",
    "service_brake_demand", "wheel_based_speed_towing", "wheel_based_speed_towed",
]

EBS_CONTENT = (
    "struct<"
    + ", ".join(f"msg_counter_{n}: bigint" for n in (11, 12, 21, 22, 23))
    + ", "
    + ", ".join(f"{m}_{s}: double" for m in EBS_MEASURES for s in ("min", "max", "mean"))
    + ", "
    + ", ".join(f"{c}_counter: bigint" for c in EBS_COUNTERS)
    + ", vhdr_vehicle_distance: bigint>"
)

TPM_SENSOR = (
    "struct<index: int, identifier: bigint, status: string, com: int, conf: int, mode: int, "
    "pressure: bigint, temperature: double, alert_pressure: int, alert_battery: boolean, "
    "alert_temp: boolean>"
)

TPM_CONTENT = (
    "struct<device_serial: bigint, nominal_pressure: bigint, device_position: int, "
    "system_pairing: int, low_pressure_warning_thr: int, low_pressure_alert_thr: int, "
    f"high_temperature_thr: int, sensors: array<{TPM_SENSOR}>>"
)

WSN_CONTENT = (
    "struct<vid: array<struct<index: int, id: bigint, tag: string, status: string, battery_status: int>>, "
    "tes: array<struct<index: int, temperature: double, battery_status: int>>, "
    "dos: array<struct<index: int, counter: int, status: int, battery_status: int>>>"
)

REEFER_CONTENT = (
    "struct<reefer_type: int, unit_run_mode: int, unit_power_mode: int, unit_city_mode: int, "
    "fuel_state: int, fuel_level: double, time_engine: bigint, time_standby: bigint, "
    "time_electric: bigint, time_switch_on: bigint, reefer_battery_state: int, "
    "reefer_battery_voltage: double, reefer_alarm_number: int, "
    "compartment: array<struct<index: int, state: int, mode: int, setpoint: double, "
    "supply_air_state: int, supply_air_value: double, return_air_state: int, return_air_value: double>>, "
    "temperature: array<struct<state: int, value: double>>, "
    "digital_input: array<struct<index: int, state: int>>, "
    "maintenance: array<struct<index: int, time: bigint>>>"
)


def _payload(content: str) -> str:
    return f"struct<header: {HEADER}, content: {content}>"


DIAG = _payload(DIAG_CONTENT)
EBS = f"array<{_payload(EBS_CONTENT)}>"
TPM = f"array<{_payload(TPM_CONTENT)}>"
WSN = f"array<{_payload(WSN_CONTENT)}>"
REEFER = f"array<{_payload(REEFER_CONTENT)}>"

# Wire name -> (lake name, type) of the flat part of a position message.
POSITION_WIRE_FIELDS = [
    ("veiculo", "vehicle", "bigint"),
    ("cliente", "customer", "bigint"),
    ("protocolo", "protocol", "int"),
    ("classeEq", "device_class", "int"),
    ("data_posicao", "position_time", "double"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("velocidade", "speed", "bigint"),
    ("direcao", "heading", "bigint"),
    ("odometro", "odometer", "bigint"),
    ("horimetro", "hour_meter", "bigint"),
    ("bateriaExt", "battery_ext", "int"),
    ("bateriaInt", "battery_int", "int"),
    ("blockVehicle", "block_vehicle", "int"),
    ("posicao_satelital", "satellite_position", "int"),
    ("ignicao", "ignition", "string"),
    ("gps_valido", "gps_valid", "string"),
    ("pos_memoria", "from_memory", "string"),
    ("software_version", "software_version", "string"),
    ("protocol_version", "protocol_version", "string"),
    ("id_motorista", "driver_id", "string"),
]

# Wire name -> lake name of the nested payloads.
PAYLOAD_WIRE_FIELDS = [
    ("pyaload_diag", "diag", DIAG),
    ("payload_ebs", "ebs", EBS),
    ("payload_tpm", "tpm", TPM),
    ("payload_wsn", "wsn", WSN),
    ("payload_reefer", "reefer", REEFER),
]

JSON_DATA = (
    "struct<"
    + ", ".join(f"`{w}`: {t}" for w, _, t in POSITION_WIRE_FIELDS)
    + ", "
    + ", ".join(f"`{w}`: {t}" for w, _, t in PAYLOAD_WIRE_FIELDS)
    + ">"
)

POSITION_ENVELOPE = f"struct<summaryDevice: struct<jsonData: {JSON_DATA}>>"
# The same envelope as a column list, the form file readers take.
POSITION_ENVELOPE_COLUMNS = f"summaryDevice struct<jsonData: {JSON_DATA}>"

# Nested schema of the position lake / landed positions table.
POSITION_SCHEMA = (
    "struct<"
    + ", ".join(f"{n}: {t}" for _, n, t in POSITION_WIRE_FIELDS[:5])
    + ", received_at: timestamp, "
    + ", ".join(f"{n}: {t}" for _, n, t in POSITION_WIRE_FIELDS[5:])
    + ", "
    + ", ".join(f"{n}: {t}" for _, n, t in PAYLOAD_WIRE_FIELDS)
    + ">"
)

BRAKE_FRAME_JSON = (
    "struct<SoftwareVersion: string, UnitIdentifier: string, SessionKey: string, Payload: string, "
    "ProtocolVersion: string, ReceptionDateTime: string>"
)

HEARTBEAT_JSON = "struct<ROName: string, EvtDateTime: string>"

ALERT_FIELDS = [
    ("ROName", "string"),
    ("EvtDateTime", "string"),
    ("vehicleExternalIdList", "array<struct<id: string, name: string>>"),
    ("DriverId", "string"),
    ("GPSLatitude", "double"),
    ("GPSLongitude", "double"),
    ("AlertUserLabel", "string"),
    ("AlertType", "string"),
    ("NotificationList", "array<struct<channel: string, target: string>>"),
    ("AlertLevel", "bigint"),
    ("ThresholdLabel", "string"),
    ("ThresholdValue", "double"),
    ("ThresholdUnit", "string"),
    ("ThresholdOperator", "string"),
    ("RaisedValueList", "array<double>"),
    ("WSNVIDList", "array<string>"),
]

ALERT_JSON = (
    "struct<" + ", ".join(f"`{n}`: {t}" for n, t in ALERT_FIELDS) + ">"
)
