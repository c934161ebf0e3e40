"""Generate small edge-case tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from listinglake.fields import FIELD_TYPES, LISTING_HEADER, SOLD_FIELDS
from listinglake.headers import BYTE_ORDER_MARK
from tests.support.tables import NOON, page, make_pull, replies

TEXT_VALUES = [
    "",
    " ",
    "N/A",
    " N/A",
    "None",
    "none",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"c',
    "two\nlines",
    "two\r\nlines",
    "\n",
    "\r\n,",
    "lone\rreturn",
    "back\\slash\\",
    "Cañada 😀",
    "～",
    "#1",
    "it's ${x}",
    "02134",
    "1.25E7",
    "true",
]
NUMBER_STRINGS = [
    "3",
    "3.0",
    "03",
    "+3",
    "-0",
    "-0.0",
    "2.5",
    ".5",
    "5.",
    "1e3",
    "1E-2",
    "0.005",
    "1,840",
    " 3",
    "3 ",
    "1d",
    "0x1F",
    "Infinity",
    "1e999",
    "2147483648",
    "999999999999.995",
    "three",
    "٣",
    "9007199254740993",
    "9007199254740992",
    "9223372036854775808",
    "250000",
    "12500000.0",
]
BOOLEAN_STRINGS = ["True", "TRUE", "false", "Y", "1", " true", "t"]
DATE_STRINGS = [
    "2026-02-01",
    "2026-02-28",
    "2026-03-01",
    "2026-01-31",
    "2026-02-30",
    "2026-2-1",
    "2026-02",
    "02/03/2026",
    "2026-02-10T10:00:00",
    "2026-01-31T23:30:00-08:00",
    "2026-03-01T01:00:00+05:30",
    "2026-02-14T00:00:00.000Z",
    "2026-02-14T10:15Z",
    "2026-02-05 ",
    "1582-10-10",
    "2025-12-24",
]
LISTING_KEYS = [
    None,
    "",
    "k1",
    "k1",
    "k1",
    "K1",
    "k1 ",
    "NA",
    *(f"k{n}" for n in range(2, 40)),
]
STATUSES = ["Closed"] * 8 + [
    "Active",
    "Active",
    "Pending",
    "closed",
    "Closed ",
    "",
    None,
]
PROPERTY_TYPES = ["Residential"] * 14 + [
    "Land",
    " RESIDENTIAL ",
    "Residential\t",
    "Resıdentıal",
    "",
    None,
]

_STRINGS_BY_TYPE = {
    "string": TEXT_VALUES,
    "boolean": BOOLEAN_STRINGS,
    "date": DATE_STRINGS,
}
_VALUES_BY_TYPE = {
    "string": TEXT_VALUES,
    "boolean": [True, False],
    "date": [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2026, 2, 28),
        date(2026, 3, 1),
        date.max,
    ],
    "decimal(14,2)": [
        Decimal(text) for text in ("0", "-5.25", "0.01", "999999999999.99")
    ],
    "double": [0.0, -0.0, -1.5, 1e-7, 1.25e7, 1e22, math.nan, math.inf, -math.inf],
    "int": [0, -1, 3, 2**31 - 1],
    "bigint": [0, 2**53 + 1, -(2**63)],
}


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministically generated rows, keyed by table name."""
    rng = Random(7)
    return {
        "property_records": [
            {"record_id": 3 * n - 50, **_generate_record(rng, n)} for n in range(400)
        ],
        "property_updates": _generate_updates(rng),
        **_generate_feed_tables(rng),
        **_generate_snapshot_tables(rng),
    }


def _generate_record(rng: Random, key_suffix: int) -> dict:
    record = {
        name: rng.choice([None, *_VALUES_BY_TYPE[dtype]])
        for name, dtype in FIELD_TYPES.items()
    }
    listing_date = date(2025, 1, 1) + timedelta(days=rng.randrange(430))
    lat, lon = rng.choice(
        [(34.0, -118.0), (34.0, -118.0), (89.995, 0.0), (-10.0, 179.995)]
    )
    typical_values = {
        "ListingKey": rng.choice(
            [rng.choice(LISTING_KEYS), f"own{key_suffix}", f"own{key_suffix}"]
        ),
        "MlsStatus": rng.choice(STATUSES),
        "PropertyType": rng.choice(PROPERTY_TYPES),
        "PropertySubType": rng.choice(["House", "House", "Flat"]),
        "ListingContractDate": listing_date,
        "PurchaseContractDate": listing_date + timedelta(days=rng.randrange(-2, 70)),
        "CloseDate": listing_date + timedelta(days=rng.randrange(20, 90)),
        "ClosePrice": Decimal(rng.randrange(200, 420) * 1000),
        "LivingArea": float(rng.randrange(800, 2000)),
        "StateOrProvince": rng.choice(["XA", "XB"]),
        "CountyOrParish": rng.choice(["North", "South"]),
        "City": rng.choice(["Ayr", "ayr", "Bree"]),
        "UnparsedAddress": rng.choice(
            ["{} Elm St", " {}  ELM st ", "{} ÉLM St"]
        ).format(rng.randrange(60)),
        "PostalCode": rng.choice(["02134", "02134-1234"]),
        "Latitude": lat + rng.randrange(60) / 10_000,
        "Longitude": (lon + rng.randrange(40) / 2_000 + 180) % 360 - 180,
    }
    return {
        **record,
        **{
            name: value for name, value in typical_values.items() if rng.random() < 0.93
        },
    }


def _generate_updates(rng: Random) -> list[dict]:
    # DST starts on this date in the test time zone, so 02:00-03:00 does not exist locally.
    start = datetime(2026, 3, 8, 1, 30)
    delays = [-1.5, 0, 0.999, 86_400, 86_400.000001, 6_000_000]
    updates = []
    for update_id in range(250):
        modified_at = start + timedelta(minutes=10 * rng.randrange(30))
        received_at = modified_at + timedelta(seconds=rng.choice(delays))
        record = _generate_record(rng, rng.randrange(600))
        if update_id % 3 == 0:
            record.update(
                ListingKey="k1", ListPrice=rng.choice([None, None, Decimal(5)])
            )
        metadata = {
            "update_id": update_id,
            "modified_at": modified_at,
            "received_at": received_at,
        }
        updates += [{**metadata, **record}] * rng.choice([1, 1, 2])
    return updates


def _generate_text_record(rng: Random) -> dict:
    record = {
        name: rng.choice(_STRINGS_BY_TYPE.get(dtype, NUMBER_STRINGS))
        for name, dtype in FIELD_TYPES.items()
        if rng.random() < (0.3 if dtype == "string" else 0.03)
    }
    return {
        **record,
        "CloseDate": rng.choice(DATE_STRINGS[:3] * 4 + DATE_STRINGS),
        "ListingContractDate": rng.choice(DATE_STRINGS[:3] * 4 + DATE_STRINGS),
        **{
            name: rng.choice(NUMBER_STRINGS[:7] * 3 + NUMBER_STRINGS)
            for name in ("ListPrice", "ClosePrice")
        },
        "ListingKey": rng.choice(LISTING_KEYS),
        "MlsStatus": rng.choice(STATUSES),
        "PropertyType": rng.choice(PROPERTY_TYPES),
    }


def _generate_feed_tables(rng: Random) -> dict[str, list[dict]]:
    overrides = [
        {},
        {
            "Flooring": ["Tile", "Wood"],
            "listingkey": "other case",
            "a.b": {"nested": [1]},
        },
        {
            "ClosePrice": 12500000.0,
            "BedroomsTotal": 0,
            "FireplaceYN": False,
            "PostalCode": 2134,
        },
        {"ListAgentEmail": "agent@mail.example", "City": None, "Levels": []},
    ]

    def generate_body(next_link: str | None) -> str:
        records = [
            {**_generate_text_record(rng), **rng.choice(overrides)}
            for _ in range(rng.randrange(7))
        ]
        edge_case_items = rng.choice(
            [[], [], [None], [{}], [None, 7, "text", "{}", [{}]]]
        )
        return page(*edge_case_items, *records, link=next_link)

    edge_case_bodies = [
        "{}",
        " {}\n",
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'value': []}",
        None,
        generate_body(None)[:-9],
        json.dumps({"value": {"ListingKey": "k1"}, "@odata.nextLink": "p3"}),
        json.dumps({"value": "none", "@odata.nextLink": None}),
        page({}, link=""),
    ]
    pulls, requests = [], []
    for pull_id in range(70):
        pulls.append(
            make_pull(
                pull_id,
                rng.choice(["sold"] * 5 + ["listings"] * 5 + ["Sold"]),
                slice_id=rng.randrange(18),
                month_label=rng.choice(["202602"] * 8 + ["202603", "2026/2"]),
                started_at=NOON + timedelta(hours=rng.randrange(3)),
            )
        )
        n_pages = rng.randrange(6)
        for page_number in range(1, n_pages + 1):
            next_link = (
                f"p{page_number + 1}"
                if page_number < n_pages
                else rng.choice([None] * 6 + ["p1", "p9"])
            )
            requests.append((pull_id, f"p{page_number}", 200, generate_body(next_link)))
            if rng.random() < 0.2:
                status = rng.choice([None, 200, 401, 500])
                requests.append(
                    (pull_id, f"p{page_number}", status, generate_body(next_link))
                )
    rng.shuffle(requests)
    requests += [
        (pull_id, "p2", 200, body) for pull_id, body in enumerate(edge_case_bodies, 1)
    ]
    return {"feed_pulls": pulls[1:], "feed_pages": replies(*requests)}


def _format_csv_line(values: list, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(values)
    return buffer.getvalue()[:-2]


def _encode_randomly(rng: Random, text: str) -> bytes:
    cp1252_bytes = text.encode("cp1252", errors="replace")
    with_euro = cp1252_bytes.replace(b"?", b"\x80")
    undecodable = cp1252_bytes.replace(b"?", b"\x81")
    return rng.choice([text.encode(), with_euro, undecodable])


def _generate_snapshot_tables(rng: Random) -> dict[str, list[dict]]:
    base_columns = ["ListingKey", "PropertyType", "ListPrice", "CloseDate"]
    headers = {
        "Sold202602.csv": list(SOLD_FIELDS),
        "Sold202603.csv": rng.sample(SOLD_FIELDS, 79),
        "Sold202613.csv": [
            *base_columns,
            "City",
            "city",
            "Note, `office`",
            "it's",
            "two\nlines",
            "",
        ],
        "Sold [1] {a,b} 100%+ñ.csv": ["PropertyType"],
        "Sold.csv": ["ListingKey", "ListPrice"],
        "Sold😀.csv": [*base_columns, "Extra"],
        "Sold～.csv": [*base_columns, "Other"],
        "Sold202602_filled.csv": [*base_columns, "Filled", "ListPrice"],
        "Sold202602_filled_v2.csv": list(SOLD_FIELDS),
        "Sold202001_filled.csv": base_columns,
        "Sold202602_Filled.csv": base_columns,
        "sold202602.csv": base_columns,
        "Sold202602.csv.bak": base_columns,
        "Listing202602.csv": list(LISTING_HEADER),
        "Listing202601.csv": [
            *LISTING_HEADER,
            "PropertyType",
            "PropertyType.1",
            "ViewYN",
        ],
        "Listing202512.csv": [],
        "Listing202512_filled.csv": base_columns,
    }
    files, lines = [], [(99, "a line of no known file")]
    for file_id, (file_name, header) in enumerate(headers.items()):
        bom = BYTE_ORDER_MARK if file_id % 3 == 0 else ""
        modified_at = datetime(rng.choice([2024, 2025, 2026]), 1, 1)
        files.append(
            (
                file_id,
                "raw",
                file_name,
                modified_at,
                bom + _format_csv_line(header, file_id % 4 == 1),
            )
        )
        for _ in range(40):
            record = {
                **_generate_text_record(rng),
                "Extra": rng.choice(BOOLEAN_STRINGS[:3]),
            }
            values = [
                record.get(column) if rng.random() < 0.95 else "NULL"
                for column in header
            ]
            values = rng.choice(
                [values] * 10 + [values[: len(values) // 2], [*values, ""]]
            )
            lines += [
                (file_id, _format_csv_line(values, rng.random() < 0.1))
            ] * rng.choice([1, 1, 2])
        lines += [
            (file_id, text) for text in ("", " \t", '""', ",", '"x"y,Residential')
        ]
        if file_id % 2 == 0:
            lines += [
                (file_id, _format_csv_line(header)),
                (file_id, 'k2,Residential,5" pipe'),
            ]
    rng.shuffle(lines)
    lines += [(2, 'k3,Residential,"never closed'), (2, "k4,Residential,7")]
    files += [
        (50, "raw", "Sold202511.csv", NOON, None),
        (51, "raw", "Listing202511.csv", NOON, "ListingKey,ListingKey"),
        (52, "raw/archive", "Sold202602.csv", NOON, "PropertyType"),
    ]
    lines += [(50, "k1,Residential"), (52, "Residential")]
    file_columns = ("file_id", "folder", "file_name", "modified_at", "header_line")
    return {
        "snapshot_files": [
            dict(zip(file_columns, file, strict=True)) for file in files
        ],
        "snapshot_lines": [
            {"line_id": i**3 - 1000, "file_id": file_id, "line_text": text}
            for i, (file_id, text) in enumerate(lines)
        ],
        "received_lines": [
            {
                "line_id": i,
                "file_id": file_id,
                "line_bytes": _encode_randomly(rng, text),
            }
            for i, (file_id, text) in enumerate(lines)
        ],
    }
