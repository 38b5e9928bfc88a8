"""Small input tables covering the edge cases the schemas allow. All data is synthetic,
including the deliberately malformed CSV, JSON and numbers.
"""

import datetime as dt
import random

from tests.rows import (
    NAN,
    parse_datetime,
    parse_date,
    trip,
    make_upload_record,
    make_weather_json,
)

ZONES = [
    (1, "Velmoor", "Quay", "Core"),
    (2, "Velmoor", "Quay", "Core"),
    (3, "Orrowick", 'Market, "Old"', None),
    (4, "orrowick ", None, "Outer"),
    (5, None, "Nowhere", "N/A"),
    (6, "N/A", "Åsen\nLower", "N/A"),
    (7, "", "Blank", "Outer"),
    (8, "Idle", "No trips here", "Outer"),
]

# Covers every threshold value, missing dates, nulls and the spring daylight saving transition.
PRECIP = {
    "2023-01-31": 0.7,
    "2023-02-01": 0.5,
    "2023-02-28": 1.0,
    "2023-03-01": 0.1,
    "2023-03-05": 0.0,
    "2023-03-10": 0.2,
    "2023-03-11": 5.0,
    "2023-03-12": 12.5,
    "2023-03-13": None,
    "2023-03-14": 0.3,
    "2023-03-19": 0.0,
    "2023-04-30": 2.0,
    "2023-05-01": 3.0,
    "2023-06-02": 0.0,
    "2023-06-30": 8.0,
}
_TRIP_DAYS = [*PRECIP, "2023-03-15", "2023-06-10", "1969-12-31", "2031-07-04"]
_PICKUP_TIMES = [
    "00:00",
    "00:30",
    "01:30:00.9",
    "02:30",
    "03:00:00.000001",
    "17:15",
    "23:59:59.5",
]


def _random_trip(pick) -> dict:
    pickup = f"{pick(_TRIP_DAYS)} {pick(_PICKUP_TIMES)}"
    return trip(
        pick([pickup] * 30 + [None]),
        minutes=pick([5, 12, 12, 30, 30, 119.99, 0, 0.004, -7, 3000]),
        vendorid=pick([1, 1, 2, 0, None]),
        passenger_count=pick([1.0, 0.0, None, NAN]),
        trip_distance=pick([1.0, 2.5, 7.25] * 8 + [900.0, 0.0, -1.0, None, NAN]),
        ratecodeid=pick([1.0, 1.0, 2.0, None]),
        store_and_fwd_flag=pick(["N", "Y", "", None]),
        pulocationid=pick([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99, None]),
        dolocationid=pick([1, 2, 2, 3, 5, 98, None]),
        payment_type=pick([1, 2, None]),
        fare_amount=pick([8.0, 10.0, 10.5, 14.0] * 6 + [400.0, 0.0, -10.0, None, NAN]),
        tip_amount=pick([0.0, 2.0, None, NAN]),
        airport_fee=pick([0.0, 1.25, None]),
        total_amount=pick([12.0, 12.5, 20.25] * 4 + [0.0, -3.0, None, NAN]),
        source_month=parse_date(pick(["2023-02-01", "2023-03-01", "2023-03-01"])),
    )


def trips() -> list[dict]:
    """Return random trips with exact duplicates, near-duplicates and fare reversals.

    The data is skewed: one repeated record makes up a third of all rows.
    """
    rng = random.Random(7)
    rows = [_random_trip(rng.choice) for _ in range(900)]
    rows += rows[:40]
    rows += [
        {**row, "passenger_count": count}
        for row in rows[40:60]
        for count in (None, 0.0)
    ]
    rows += [
        {**row, "fare_amount": -row["fare_amount"], "payment_type": payment_type}
        for row in rows[50:80]
        if row["fare_amount"]
        for payment_type in (3, 4)
    ]
    daily_pickups = [
        parse_datetime("2023-04-01 09:00") + dt.timedelta(days=day) for day in range(29)
    ]
    rows += [trip(pickup, pulocationid=50) for pickup in daily_pickups]
    rows += [trip()] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def trip_reissues() -> list[dict]:
    """Return several revisions of one delivery, a new vendor and a revision with no valid trips."""
    march = parse_date("2023-03-01")
    april = parse_date("2023-04-01")
    return [
        trip(revision=3, total_amount=50.0),
        trip(revision=3, total_amount=50.0),
        trip(revision=3, total_amount=NAN),
        trip(revision=1, total_amount=999.0),
        trip(revision=1, vendorid=0, source_month=march, fare_amount=0.0),
        trip(revision=-2, vendorid=9, source_month=april),
    ]


def trip_uploads() -> list[dict]:
    """Return uploads with unparseable values, duplicate records and a batch missing a column."""
    numbers = [" 3 ", "-0.50", "", " NaN ", "nan", None, "1,5", "1.", ".5", "+1", "1e3"]
    numbers += ["２", "1\n"]
    timestamps = [
        " 2023-03-12 02:30:00 ",
        "2023-02-28 06:00:00",
        "2023-02-28 05:59:59",
        "2023-02-30 01:00:00",
        "2023-03-01 24:00:00",
        "2023-03-01T08:00:00",
        "2023-3-1 8:00:00",
        "2023-03-01",
        "NaN",
    ]
    overrides = [{"fare_amount": text, "vendorid": text} for text in numbers]
    overrides += [{"tpep_pickup_datetime": text} for text in timestamps]
    overrides += [
        {"pulocationid": "9" * 18},
        {"pulocationid": "9" * 19, "total_amount": "9" * 19},
    ]
    overrides += [
        {
            "batch_id": 2,
            "received_at": parse_datetime("2023-04-01"),
            "passenger_count": None,
        }
    ] * 2
    rows = [
        make_upload_record(record_id, **fields)
        for record_id, fields in enumerate(overrides)
    ]
    return rows + rows[:12]


def zone_csv_lines() -> list[tuple]:
    """Return lines from two versions of the zone CSV, where the later has the lower line ids."""
    header = "LocationID,Borough,Zone,service_zone"
    later = [
        header,
        '"1","Orrowick","Quay","Core"',
        "2,Velmoor,A,",
        "2,Moved,B,",
        "5,,,",
        "20,,,",
    ]
    earlier = [
        header,
        '3, Orrowick ,"Market, ""Old""",N/A',
        '1,Older,"",Åsen\\',
        "007,Velmoor,Padded id,Core",
        *[
            None,
            "",
            "   ",
            "4,Short",
            "4,a,b,c,d",
            "x,a,b,c",
            ",a,b,c",
            " 4,a,b,c",
            "-4,a,b,c",
        ],
        *['4,"open,b,c', '4,"a"x,b,c', '4,a"b,c,d', "1" * 19 + ",a,b,c", "４,a,b,c"],
    ]
    versions = [
        (parse_date("2023-06-01"), later + ["tbd,a,b,c", ""]),
        (parse_date("2023-02-01"), earlier),
    ]
    lines = [
        (day, line_no, text)
        for day, texts in versions
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def weather_updates() -> list[tuple]:
    """Return weather updates with tied timestamps and stale, unchanged or unparseable values."""
    early = parse_datetime("2023-07-01")
    late = parse_datetime("2023-07-02")
    updates = [
        (late, " 2023-03-01 ", "1e1", "-.5", " 0.5 "),
        (early, "2023-03-01", "+3.", "4 C", "9"),
        (early, "2023-03-11", "Infinity", "NaN", "1.5"),
        (early, "2023-03-11", "1d", "0x1", "0.05"),
        (late, "2023-03-11", "", None, "-1"),
        (early, "2023-03-12", "1", "1", "12.50"),
        (early, "2023-03-13", "1", "1", "0"),
        (early, "2023-03-15", "1", "1", "3"),
        (early, "2023-03-14", "1,5", "１", "trace"),
        (early, "2023-02-30", "1", "1", "1"),
        (early, "2023-3-5", "1", "1", "1"),
        (early, None, "1", "1", "1"),
    ]
    return [(update_id, *update) for update_id, update in enumerate(updates)]


def weather_docs() -> list[tuple]:
    """Return weather JSON documents with overlapping fetches and each kind of malformed payload."""
    days = ["2023-01-31", "2023-02-01"]
    valid = make_weather_json(days, [1, 2])
    payloads = [
        *[
            valid,
            valid,
            make_weather_json(days, [None, 4.5]),
            make_weather_json([" 2023-03-01 "]),
        ],
        *[
            make_weather_json(days, [1.5]),
            make_weather_json(days, [1, 2, 3]),
            make_weather_json(None, [1.0]),
        ],
        *[
            make_weather_json(days + days, [1, 2, 3, 4]),
            make_weather_json(["2023-02-30", None, "soon"]),
        ],
        *[
            make_weather_json(days, ["1", "2"]),
            make_weather_json([1, 2]),
            make_weather_json("2023-01-01", [1]),
        ],
        *[
            make_weather_json([]),
            make_weather_json(days, temperature_2m_min=None),
            make_weather_json(days, 7),
        ],
        *[
            None,
            "",
            "null",
            "[]",
            f"[{valid}]",
            "<html>",
            valid[:-1],
            valid[:90],
            valid + "x",
        ],
        *[f"{valid},{valid}", valid + "}", valid.replace('"', "'"), '{"error": true}'],
        *['{"daily": null}', '{"daily": [1]}', '{"daily": "{}"}', '{"daily": {}}'],
        *[valid + '],"x":[1', valid + '],"closed":true} junk', valid + "]} junk"],
        valid.replace('"time"', '"note": 1, "note": 2, "time"'),
    ]
    fetch_times = [
        parse_datetime("2023-05-01"),
        parse_datetime("2023-04-01"),
        parse_datetime("2023-05-01"),
    ]
    return [
        (n, n // 6, fetch_times[n % 3], payload) for n, payload in enumerate(payloads)
    ]


def price_quotes() -> list[tuple]:
    """Return quotes for every date in `PRECIP`, including duplicates and missing values."""
    multipliers = [0.85, 1.15, 1.0, float("nan"), 0.95, None, 1.05]
    outcomes = [True, False, True, None]
    quotes = [
        (
            n,
            parse_datetime(f"{day} 08:30"),
            n % 3 or None,
            10.0,
            multipliers[n % 7],
            outcomes[n % 4],
        )
        for n, day in enumerate([*PRECIP] * 5)
    ]
    return [*quotes, *quotes[:9], (-1, None, 1, None, 1.0, True)]


def zone_distances() -> list[tuple]:
    """Return road distances for zones 0-8, with missing or duplicate pairs and invalid mileages."""
    distances = [
        (a, b, abs(a - b) + a / 8) for a in range(9) for b in range(9) if (a + b) % 7
    ]
    distances += [
        (1, 2, 9.0),
        (2, 1, float("nan")),
        (3, 1, 0.0),
        (3, 4, 1e300),
        (None, 1, 1.0),
    ]
    return [(row_id, *row) for row_id, row in enumerate(distances)]


def build_input_tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    weather = [
        (parse_date(day), n % 5 or None, 1.0, mm)
        for n, (day, mm) in enumerate(PRECIP.items())
    ]
    return {
        "trips": trips(),
        "trip_reissues": trip_reissues(),
        "trip_uploads": trip_uploads(),
        "zones": ZONES,
        "zone_csv_lines": zone_csv_lines(),
        "weather_days": [*weather, (parse_date("2022-12-30"), 3.0, 1.0, 4.0)],
        "weather_updates": weather_updates(),
        "weather_docs": weather_docs(),
        "price_quotes": price_quotes(),
        "zone_distances": zone_distances(),
    }
