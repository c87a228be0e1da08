"""Edge-case rows for every raw table. All values are synthetic, and many are intentionally malformed."""

from datetime import datetime

from tests.support import to_csv_text, make_zip

REGISTRATION = {
    "person": "P",
    "reg_addr_koatuu": "0510100000",
    "oper_code": "100",
    "oper_name": "NEW, IMPORTED",
    "d_reg": "03.04.2021",
    "dep_code": "12",
    "dep": "O'NEIL",
    "brand": "ALFA",
    "model": "SPRINT",
    "vin": "TEST0000000000001",
    "make_year": "2015.0",
    "color": "СІРИЙ",
    "kind": "CAR",
    "body": "SEDAN",
    "purpose": "GENERAL",
    "fuel": "PETROL",
    "capacity": "1598",
    "own_weight": "1'200,5",
    "total_weight": "1700",
    "n_reg_new": "AA01",
}
HOST = {
    "host_id": 1,
    "host_name": "Test",
    "host_since": "2011-11-15",
    "host_response_time": "within an hour",
    "host_neighbourhood": "North",
    "host_response_rate": "96%",
    "host_is_superhost": "t",
}
LISTING = {
    "id": 1,
    "host_id": 1,
    "last_scraped": "2016-01-11",
    "city": "Testville",
    "property_type": "House",
    "room_type": "Entire home",
    "accommodates": "4",
    "bathrooms": "1.5",
    "bedrooms": "2",
    "latitude": "47.5",
    "longitude": "-122.25",
    "price": "$1,250.00",
}

_REGISTRATION_CHANGES = [
    {},
    {},
    dict.fromkeys(REGISTRATION),
    dict.fromkeys(REGISTRATION, ".0"),
    dict.fromkeys(REGISTRATION, "'"),
    dict.fromkeys(REGISTRATION, "#N/A N/A"),
    *(
        {"d_reg": day}
        for day in (
            "31.12.2011",
            "1.1.2012",
            "2040-12-31",
            "2041-1-1",
            "0001-1-1",
            "29.02.2020",
        )
    ),
    *(
        {"d_reg": day}
        for day in (
            "29.02.2021",
            "0000-01-01",
            "2021-04-03\n",
            "2021-04-03 ",
            "2021-04",
            "3,4,2021",
        )
    ),
    *(
        {"capacity": capacity}
        for capacity in (
            "12d",
            "Infinity",
            "1e999",
            "1e3",
            " .5 ",
            "5.",
            "-0",
            "0",
            "1 200",
            "١٢",
            " ",
        )
    ),
    *(
        {"make_year": year}
        for year in ("2147483647.9", "2147483648", "-2147483648.5", "-1.9", "2030")
    ),
    *({"person": person} for person in ("PP", "P'", "😀", "N/A", "none")),
    *(
        {"model": model}
        for model in (
            "sprint",
            "SPRINT ",
            " SPRINT",
            "SPRINTS",
            "SPR😀NT",
            "SPRIN",
            "SPRI",
            "ＺＺ",
            None,
        )
    ),
    {"brand": None, "model": "ALFA"},
    {"n_reg_new": "😀" * 16},
    {"n_reg_new": "X" * 17, "capacity": "big"},
    {"oper_name": 'LINE\r\nBREAK; "QUOTED" \\'},
    {"vin": None},
    {"vin": "TEST0000000000002", "reg_addr_koatuu": "77"},
    {"vin": "TEST0000000000002", "n_reg_new": "AA02", "d_reg": "2021-05-01"},
    {"vin": "TEST0000000000003", "n_reg_new": "AA02", "make_year": "2001"},
    {"vin": None, "n_reg_new": "AA02"},
    {"kind": "SLEDGE", "total_weight": None},
    {"kind": "SLEDGE"},
]
_HOST_CHANGES = [
    {},
    {},
    {"host_name": None},
    {"host_name": None},
    {**dict.fromkeys(HOST), "host_id": 2},
    *(
        {"host_id": 3, "host_since": day}
        for day in ("2008-1-1", "2007-12-31", "2016-01-01", "2016-01-02", "5.8.2011")
    ),
    *(
        {"host_id": 4, "host_response_rate": rate}
        for rate in ("%", "96,5%", "9%6", "N/A", "0.5%")
    ),
    *({"host_id": 5, "host_is_superhost": flag} for flag in ("T", "t ", "")),
    {"host_id": 6, "host_name": "😀" * 130},
    {"host_id": 6, "host_name": "x" * 131, "host_neighbourhood": "Only here"},
    {"host_id": 7, "host_neighbourhood": "y" * 101},
    {"host_id": 8, "host_about": ' says "hi",\r\nthen \\"bye\\" \r'},
]
_LISTING_CHANGES = [
    {},
    {},
    {"host_id": 2, "price": "$5", "last_scraped": "never", "city": None},
    {**dict.fromkeys(LISTING), "id": 2, "host_id": 99},
    *({"id": 3, "price": price} for price in ("$", "free", "-$5", "$0.00", "85")),
    *(
        {"id": 4, "bathrooms": bathrooms}
        for bathrooms in ("-1.5", "3e9", "2147483647.5")
    ),
    *(
        {"id": 5, "property_type": property_type}
        for property_type in ("h" * 30, "h" * 31, "house", None)
    ),
    {
        "id": 6,
        "amenities": '{TV, TV ,"Pool, heated",,"",Un"closed, quote}',
        "accommodates": "2.9",
    },
    {"id": 6, "amenities": "{}"},
    {"id": 7, "latitude": "10", "longitude": "179.9996", "amenities": "TV"},
    {"id": 8, "latitude": "10", "longitude": "-179.9996"},
    {"id": 9, "latitude": "90", "longitude": "0"},
    {"id": 10, "latitude": "89.9999", "longitude": "135"},
    {"id": 11, "latitude": "91"},
]
_EXPORT_CHANGES = [
    {"last_scraped": "2016-4-1", "price": None},
    {"id": 2, "last_scraped": None},
    {"id": 3, "last_scraped": "2016-01-10"},
    {"id": 7, "last_scraped": "N/A"},
    {"id": 8},
    {
        "id": 50,
        "summary": '\r\n"a",\\\n',
        "host_about": "  ",
        "name": "#1",
        "notes": '"',
    },
    {"id": 51, "price": "free", "host_response_rate": "high"},
]
_NIGHTS = [
    *(
        (1, day, "f")
        for day in (
            "2016-01-30",
            "2016-1-31",
            "2016-01-31",
            "2016-02-01",
            "2016-02-03",
            "2016-02-30",
        )
    ),
    *((1, "2016-02-03", flag) for flag in ("t", None)),
    *((2, day, "T") for day in ("2015-12-31", "2016-01-01", None, "N/A", "soon")),
    (3, "2016-03-01", "t"),
    (404, "2016-03-01", ""),
]
_CSV = "\r\n".join(
    [
        "D_REG;BRAND;EXTRA;CAPACITY",
        "",
        '1.2.2021;"A;""B""\r\n";x;1',
        "2021-2-1;B",
        ";;;;",
        "never;C;;2",
        "2021-2-1;B",
    ]
)
_ARCHIVES = {
    "drifted.zip": make_zip(
        {"notes.txt": "ignored", "drifted.csv": "\N{ZERO WIDTH NO-BREAK SPACE}" + _CSV}
    ),
    "sent.zip": make_zip({"sent.csv": "BRAND;MODEL\nA;\nB;C\nB;C\n"}),
    "resent.zip": make_zip({"resent.csv": "MODEL;BRAND\nC;B\nN/A;A\nC;B"}),
    "swapped.zip": make_zip({"swapped.csv": "BRAND;MODEL\n;A\nB;C\nB;C\n"}),
    "a.zip.zip": make_zip({"a.csv.csv": "VIN\n"}),
    "empty.zip": make_zip({"empty.csv": ""}),
    "misnamed.zip": make_zip({"other.csv": _CSV}),
    "cut.zip": make_zip({"cut.csv": _CSV})[:40],
    "latin.zip": make_zip({"latin.csv": b"BRAND\nCITRO\xcbN\n"}),
}
_HOSTS_CSV = "host_id,host_response_rate\n1,50%\n"
_CALENDAR_CSV = "listing_id,available,date\n1,t,x\n1,f,x\n1"
_FILES = {
    "sound/hosts.csv": _HOSTS_CSV,
    "sound/listings.csv": 'price,id,host_id,square_feet,property_type\n"$1,000",007,1,,Loft\n',
    "sound/calendar.csv": _CALENDAR_CSV,
    "sound/readme.txt": "a,b,c,d\n 1 ,1,9223372036854775808,\n+2,,1,\n",
    "partial/hosts.csv": "host_id",
    "long/hosts.csv": _HOSTS_CSV,
    "long/listings.csv": f"id,host_id,room_type\n1,1,{'r' * 31}\n",
    "long/calendar.csv": _CALENDAR_CSV,
    "bad/hosts.csv": 'host_name,host_id\n"x\n\ny",1\nno id\nz,-1\nw,2,extra\n""\n',
    "bad/listings.csv": "host_id,price\n1,$5\n",
    "bad/calendar.csv": "listing_id,available\n1.0,t\n99999999999999999999,f\n",
}


def registrations(overrides: list[dict], first_line: int = 1) -> list[dict]:
    """Build one row per set of overrides to the valid registration, with line numbers increasing by three."""
    return [
        {"line_no": first_line + 3 * index, **REGISTRATION, **override}
        for index, override in enumerate(overrides)
    ]


def make_registry_csv(overrides: list[dict]) -> str:
    """Build a CSV in the supplier's format, with one row per set of overrides to the valid registration."""
    return to_csv_text(
        [
            {
                column.upper(): value
                for column, value in (REGISTRATION | override).items()
            }
            for override in overrides
        ],
        ";",
    )


EDGE_CASE_ROWS = {
    **{
        f"registrations_{year}": registrations(_REGISTRATION_CHANGES, 10**12)
        for year in (2020, 2021, 2022)
    },
    "registry_archives": [
        {
            "url": f"https://test.example/{name}",
            "fetched_at": datetime(2023, 1, day),
            "content": content,
        }
        for day, (name, content) in enumerate(_ARCHIVES.items(), start=1)
    ],
    "rental_hosts": [HOST | override for override in _HOST_CHANGES],
    "rental_listings": [LISTING | override for override in _LISTING_CHANGES],
    "rental_export": [HOST | LISTING | override for override in _EXPORT_CHANGES],
    "rental_calendar": [
        dict(zip(("listing_id", "date", "available"), row, strict=True))
        for row in _NIGHTS
    ],
    "rental_files": [
        {"file_path": f"test/{name}", "file_text": text}
        for name, text in _FILES.items()
    ],
}
