"""Column expressions decoding EBPMS brake frames (hex payloads).

Layout (bytes): 0 payload version, 1 payload type (0xFD), 2 cause,
3 generation number, 4 payload number, 5-8 message time (little-endian epoch
seconds), 9-14 ASCII prefix, 15-48 ASCII text
'RR/TTTTTTTT-DDDD/AA/±HH/BB-EE/PPPP' of hex numbers, then a checksum.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Firmware versions whose frames carry the layout above.
ACCEPTED_VERSIONS = ["41603828", "41314328", "41603833", "41314333", "41603844"]

FRAME_PREFIX = "01FD"
BODY_PATTERN = (
    r"^([0-9A-Fa-f]{2})/([0-9A-Fa-f]{8})-([0-9A-Fa-f]{4})/([0-9A-Fa-f]{2})/([+-])([0-9A-Fa-f]{2})"
    r"/([0-9A-Fa-f]{2})-([0-9A-Fa-f]{2})/([0-9A-Fa-f]{4})$"
)
HEX_BYTES = r"^([0-9A-Fa-f]{2})+$"
ASCII_BYTES = r"^([0-7][0-9A-Fa-f])+$"
BODY_FIRST_BYTE = 15
BODY_BYTES = 34


def hex_number(text: Column) -> Column:
    """Unsigned big-endian hex text as a long; null unless all hex and small enough for a long."""
    digits = F.regexp_extract(text, r"^0*([0-9A-Fa-f]{1,16})$", 1)
    return F.when(digits != "", F.conv(digits, 16, 10).try_cast("bigint"))


def frame_byte(payload: Column, i: int) -> Column:
    return hex_number(F.substring(payload, 2 * i + 1, 2)).cast("int")


def little_endian(payload: Column, first: int, n: int) -> Column:
    parts = [F.substring(payload, 2 * (first + k) + 1, 2) for k in reversed(range(n))]
    return hex_number(F.concat(*parts))


def frame_body(payload: Column) -> Column:
    """The ASCII text of bytes 15-48; null if a byte there isn't ASCII."""
    text = F.substring(payload, 2 * BODY_FIRST_BYTE + 1, 2 * BODY_BYTES)
    return F.when(text.rlike(ASCII_BYTES), F.decode(F.unhex(text), "US-ASCII"))


def body_field(body: Column, group: int) -> Column:
    return F.regexp_extract(body, BODY_PATTERN, group)


def is_decodable(payload: Column, version: Column, *identifiers: Column) -> Column:
    """Whether a frame has the known layout and its text and ``identifiers`` are readable."""
    readable = reduce(and_, [hex_number(i).isNotNull() for i in identifiers], F.lit(True))
    body = frame_body(payload)
    return (
        payload.startswith(FRAME_PREFIX)
        & version.isin(*ACCEPTED_VERSIONS)
        & payload.rlike(HEX_BYTES)
        & (F.length(payload) >= 2 * (BODY_FIRST_BYTE + BODY_BYTES))
        & body.rlike(BODY_PATTERN)
        & (hex_number(body_field(body, 2)) != 0)
        & readable
    )
