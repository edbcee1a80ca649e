"""Small landed tables covering edge cases: nulls, ties, duplicates, hot keys, and gaps exactly at a threshold.

All data is synthetic, including the access keys, the addresses and the corrupted text.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone
from itertools import product
from random import Random

from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from emberlake.functions.times import DAY, HOUR
from emberlake.sources.schemas import AUDIT_RECORD_SCHEMA, to_snake_case
from tests.support import at, payload, make_reading

SENSOR_TYPES = [
    (1, "probe", "Acme", 50.0, 130.0),
    (2, "probe", "ACME ", None, 100.0),
    (3, "gauge", None, 80.0, None),
    (4, "prototype", None, None, None),
    (5, "miswired", "Acme", 120.0, 60.0),
    (6, None, "Ünused", 0.0, 1.0),
]
LOCATIONS = [
    (10, "Hall", "Köln", 50.5, 6.25),
    (11, "Hall", "KÖLN ", None, None),
    (12, None, None, 0.0, -3.5),
    (13, "Empty hall", "Oslo", 60.0, 10.75),
]
STEADY_DEVICES = (40, 41, 42)
SENSORS = [
    *((device, 1, 10) for device in (1, 2, 3, -4)),
    (5, 2, 10),
    (6, 3, 11),
    (7, 4, 11),
    (8, 5, 12),
    (2**40, 1, 12),
    (20, None, 10),
    (21, 99, 10),
    (22, 1, None),
    (23, 1, 99),
    (24, 2, 99),
    (30, 1, 10),
    *((device, 1, 14) for device in STEADY_DEVICES),
]
HOT_DEVICE = 1
REPORTING_DEVICES = [
    device for device, _, _ in SENSORS if device not in (30, *STEADY_DEVICES)
] + [404, None]

# Boundary values: time gaps at and around every job threshold, and temperatures at the sensor types' limits.
GAP_SECONDS = (
    0,
    1e-6,
    1,
    59,
    60,
    61,
    300,
    300.000001,
    360,
    420,
    600,
    600.000001,
    1799,
    1800,
    HOUR,
)
EDGE_CASE_TEMPERATURES = (
    50.0,
    130.0,
    100.0,
    80.0,
    0.0,
    -0.0,
    -200.0,
    850.0,
    math.nan,
    math.inf,
    -math.inf,
)
EDGE_CASE_PAYLOADS = (
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"7",
    b"not json",
    b"\xff\xfe\x00",
    b'[{"temperature": 1}]',
    b'{"deviceId": 1, "temperature": 9',
    b'{"deviceId": 1, "temperature": 9} trailing',
    b'{"deviceId": 1, "temperature": 9}}',
    b"{'deviceId': 1, 'temperature': 9}",
    b'{"DeviceID": 1, "temperature": 9}',
    b'{"timestamp": "bad", "deviceId": 1, "temperature": 9}',
    b'{"timestamp": 1741262400, "deviceId": 1, "temperature": 9}',
    b'{"timestamp": "2025-02-30 00:00:00", "deviceId": 1, "temperature": 9}',
    b'{"temperature": 1e2, "extra": {"a": [1]}, "deviceId": 2, "timestamp": "2025-03-06T13:00:00+01:00"}',
)
EDGE_CASE_EVENT_TIMES = (
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-02-10T10:00:00.5Z",
    "2025-02-10T10:00:00+01:00",
)
EDGE_CASE_LINES = (
    "",
    " \t",
    "{}",
    "[]",
    "prose",
    '{"Records":[{"eventID":"cut',
    '{"Records":[]}',
    '{"Records":null}',
    '{"Records":"none"}',
    '{"Records":{"eventID":"no array"}}',
    '{"records":[{"eventID":"lower case"}]}',
    '{"Records":[null,7,{"eventID":"beside bad elements"}]}',
    '{"Records":[{"eventID":"wrong types","readOnly":"true","resources":"none","userIdentity":null,"new":null}]}',
)


def build_edge_case_tables() -> dict[str, list]:
    """Return deterministic rows for every landed table, keyed by table name."""
    rng = Random(7)
    return {
        "sensors": SENSORS,
        "sensor_types": SENSOR_TYPES,
        "locations": LOCATIONS,
        "sensor_readings": _generate_readings(rng),
        "sensor_messages": _messages(rng),
        "audit_records": [
            to_landed_format(record)
            for record in _generate_audit_records(rng, first_day=1)
        ],
        "audit_files": _files(rng),
    }


def to_landed_format(
    value: object, data_type: DataType = AUDIT_RECORD_SCHEMA
) -> object:
    """Convert an audit record to the landed table format: snake_case field names, nested values as JSON strings."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            to_snake_case(field.name): to_landed_format(
                value.get(field.name), field.dataType
            )
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [to_landed_format(element, data_type.elementType) for element in value]
    if isinstance(data_type, MapType):
        return [
            (key, to_landed_format(entry, data_type.valueType))
            for key, entry in value.items()
        ]
    return (
        _to_compact_json(value)
        if data_type == StringType() and not isinstance(value, str)
        else value
    )


def _generate_timestamps(rng: Random, start: float, steps: int) -> list[float]:
    timestamps = [start]
    for _ in range(steps):
        timestamps.append(
            timestamps[-1] + (rng.choice(GAP_SECONDS) if rng.random() < 0.12 else 20)
        )
    return timestamps


def _generate_readings(rng: Random) -> list[tuple]:
    rows = []
    for start in (-DAY, DAY - HOUR):
        shared_timestamps = _generate_timestamps(rng, start, 90)
        for device in REPORTING_DEVICES + [HOT_DEVICE] * 6:
            temperature = 90.0
            for seconds in (
                _generate_timestamps(rng, start, 90)
                if device == HOT_DEVICE
                else shared_timestamps
            ):
                if rng.random() < 0.6:
                    is_edge_case = rng.random() < 0.15
                    temperature = (
                        rng.choice(EDGE_CASE_TEMPERATURES)
                        if is_edge_case
                        else round(rng.gauss(90, 20), 1)
                    )
                if rng.random() < 0.9 and (device != 3 or start < 0):
                    rows.append(
                        make_reading(
                            device,
                            seconds,
                            temperature,
                            rng.choice((0, 0, 1, 2, 100, 120, 900)),
                        )
                    )
    # Simulate a level shift: the last steady device reads eight degrees higher from 02:00 onwards.
    for device, seconds in product(STEADY_DEVICES, range(0, 5 * HOUR, 900)):
        rows.append(
            make_reading(
                device,
                seconds,
                98.5 if device == STEADY_DEVICES[-1] and seconds >= 2 * HOUR else 90.5,
            )
        )
    clock_reset_time = datetime(2000, 1, 1, tzinfo=timezone.utc)
    rows += [
        (device, event_time, 70.0, at(0))
        for device in (2, 404, None)
        for event_time in (None, clock_reset_time)
    ]
    rows += rng.sample(rows, 100) + [make_reading(2, DAY, 140.0)] * 500
    rng.shuffle(rows)
    return rows


def _messages(rng: Random) -> list[tuple]:
    temperatures = (
        7,
        "ERROR",
        "ERROR",
        "ERROR",
        "12.5",
        "-3",
        "12.5 C",
        " 1",
        "NaN",
        "-INF",
        None,
        True,
        [1],
    )
    noon = 2 * DAY + 12 * HOUR
    messages = [(noon, data) for data in EDGE_CASE_PAYLOADS]
    for device in REPORTING_DEVICES + [HOT_DEVICE] * 6 + [5.0, "5"]:
        for seconds in _generate_timestamps(rng, noon - HOUR, 50):
            value = (
                rng.choice(temperatures)
                if rng.random() < 0.4
                else round(rng.gauss(90, 30), 1)
            )
            messages.append(
                (
                    seconds + rng.choice((0, 0, 1, 200)),
                    payload(device, seconds, value).encode(),
                )
            )
    rows = [
        (
            index // 2,
            f"shard-{index % 2}",
            rng.choice(("gw-0", "gw-0", "GW-0", "")),
            at(seconds),
            data,
        )
        for index, (seconds, data) in enumerate(messages + rng.sample(messages, 40))
    ]
    return rows + rng.sample(rows, 60)


def _generate_audit_records(rng: Random, first_day: int) -> list[dict]:
    records = []
    for day in (0, 1, 7, 7, 8, 20, 21, 21, 22):
        for seconds in _generate_timestamps(rng, (first_day + day) * DAY - HOUR, 70):
            event_time = datetime(2025, 1, 31, tzinfo=timezone.utc) + timedelta(
                seconds=seconds
            )
            records += [
                _generate_audit_record(rng, f"{event_time:%Y-%m-%dT%H:%M:%SZ}", day)
                for _ in range(rng.randint(1, 2))
            ]

    chain = [(f"key-{depth}", f"key-{depth + 1}") for depth in range(20)]
    cycles = [
        ("ring-a", "ring-b"),
        ("ring-b", "ring-a"),
        ("ring-b", "tail"),
        ("loop", "loop"),
    ]
    for parent, child in [
        *chain,
        *cycles,
        ("later-parent", "key-5"),
        ("key-1", 7),
        (None, "orphan"),
    ]:
        response = {"credentials": {"accessKeyId": child}}
        caller = {"accessKeyId": parent}
        records.append(
            {
                "eventName": "AssumeRole",
                "userIdentity": caller,
                "responseElements": response,
            }
        )
    for edge_index in range(24):
        caller = {"principalId": f"far-{(edge_index + 1) // 2 * 7 % 13}"}
        records.append(
            {"userIdentity": caller, "sourceIPAddress": f"far-{edge_index // 2}"}
        )

    records += [record | {"eventVersion": "1.10"} for record in rng.sample(records, 30)]
    return records + rng.sample(records, 40) + [records[0]] * 200 + [{}, {}]


def _generate_audit_record(rng: Random, event_time: str, day: int) -> dict:
    def pick_or_null(*values: object) -> object:
        return None if rng.random() < 0.05 else rng.choice(values)

    principal = pick_or_null(
        "scanner",
        "scanner",
        "alice",
        "Alice",
        "żaba",
        "～",
        "\U0001f600",
        "",
        f"guest-{day}",
    )
    accounts = ("000000000001", "000000000002", "1")
    addresses = ("10.0.0.1",) * 8 + (
        "203.0.113.9",
        "203.0.113.09",
        "::1",
        "",
        f"10.1.{day}.1",
        f"10.1.{day}.2",
    )
    resource = {
        "ARN": pick_or_null("arn:a", "arn:A", "arn:b"),
        "accountId": pick_or_null(*accounts),
        "type": "bucket",
    }
    identity = {
        "principalId": principal,
        "arn": pick_or_null(f"arn:{principal}"),
        "accountId": pick_or_null(*accounts),
        "accessKeyId": pick_or_null("key-0", "key-3", "ring-a", f"key-of-day-{day}"),
        "type": pick_or_null("User", "User", "Root"),
        "invokedBy": pick_or_null(None, None, None, "service"),
        "sessionContext": pick_or_null(
            {},
            {
                "attributes": {"mfaAuthenticated": False},
                "sessionIssuer": {"type": "Role"},
            },
        ),
        "webIdFederationData": pick_or_null(
            None, {"federatedProvider": "idp", "attributes": {"aud": "app"}}
        ),
        **rng.choice(({}, {}, {"onBehalfOf": None})),
    }
    return {
        "eventID": pick_or_null(f"event-{rng.getrandbits(32)}"),
        "sharedEventID": pick_or_null(None, None, f"shared-{day}"),
        "eventTime": (
            rng.choice(EDGE_CASE_EVENT_TIMES) if rng.random() < 0.05 else event_time
        ),
        "eventVersion": pick_or_null("1.9"),
        "eventName": pick_or_null(
            "Get", "Get", "get", "Put", "ConsoleLogin", f"New{day // 21}"
        ),
        "eventSource": pick_or_null("store", "store", "compute"),
        "awsRegion": pick_or_null("north", "south"),
        "recipientAccountId": pick_or_null(*accounts),
        "sourceIPAddress": pick_or_null(*addresses),
        "userAgent": pick_or_null("cli", "browser"),
        "errorCode": pick_or_null(
            None, None, "AccessDenied", "AccessDenied", "LoginFailed", ""
        ),
        "readOnly": pick_or_null(True, False),
        "additionalEventData": pick_or_null(
            {"MFAUsed": "Yes"}, {"MFAUsed": "No"}, {"mfaused": "Yes"}, ["Yes"], "Yes"
        ),
        "requestParameters": pick_or_null(
            {},
            {
                "size": 5,
                "Size": None,
                "tags": {"b": [1, 2], "a": False},
                "name": 'a "b"',
            },
        ),
        "responseElements": pick_or_null(
            {"ConsoleLogin": "Success"}, {"ConsoleLogin": "Failure"}, {}
        ),
        "resources": pick_or_null([], [resource], [resource, resource, None]),
        "userIdentity": pick_or_null(identity),
        **rng.choice(
            ({}, {}, {"tlsDetails": {"version": 1.3}}, {"EventID": "other case"})
        ),
    }


def _files(rng: Random) -> list[tuple]:
    records = _generate_audit_records(rng, first_day=20)
    lines = [
        _to_compact_json({"Records": records[start::40]}) for start in range(40)
    ] + list(EDGE_CASE_LINES)
    rng.shuffle(lines)
    contents = [
        "\n".join(lines[start::30]) + rng.choice(("", "\n", "\r\n"))
        for start in range(30)
    ]
    contents += [*contents[:4], contents[0], "", "", "{}", "{}"]
    return [
        (
            f"north/2025/03/04/{index}.json",
            at(rng.choice((0, HOUR, DAY, 2 * DAY))),
            content,
        )
        for index, content in enumerate(contents)
    ]


def _to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
