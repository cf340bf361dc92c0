"""Generate a small test dataset with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed CSV lines, messages and API pages.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from cabstand.feeds import (
    AMOUNT_TYPE,
    CSV_FEEDS,
    FHV,
    GREEN,
    TIMESTAMP_TYPE,
    YELLOW,
    YELLOW_PARQUET,
    Feed,
)
from cabstand.sources.monthly_files import build_file_name, month_range
from tests.support import ZONE_ROWS, format_csv_line, write_tables

# Reporting period boundaries, a skipped and a repeated DST hour, and timestamps that are off by years.
PICKUPS = [
    "2003-01-01 00:00:59",
    "2018-10-05 12:00:00",
    "2019-03-10 02:30:00",
    "2019-09-30 23:59:59",
    "2019-10-01 00:00:00",
    "2019-10-18 09:00:00",
    "2019-10-31 23:50:00",
    "2019-11-03 01:50:00",
    "2020-03-08 01:55:00",
    "2020-04-30 23:54:59",
    "2020-10-02 07:00:00",
    "2021-06-30 23:59:59",
    "2021-07-01 00:00:00",
    "2088-02-29 10:00:00",
]
YELLOW_PARQUET_PICKUP_TIMES = [
    "2009-01-01 00:00:00",
    "2024-02-29 23:55:00",
    "2024-03-10 02:10:00",
    "2024-03-14 23:55:00",
    "2024-10-15 00:00:00",
    "2024-10-15 23:50:00",
]
TRIP_DURATIONS_SECONDS = [
    -3601,
    -1,
    0,
    1,
    59,
    60,
    300,
    300,
    301,
    600,
    777,
    1500,
    3600,
    10_800,
    600_000,
]
LOCATION_IDS = ["1", "1", "1", "2", "3", "3", "3", "12", "23", "42", "264"]
LOCATION_IDS += [
    " 42 ",
    "\t3\n",
    "+2",
    "0270",
    "3.0",
    "",
    "n/a",
    "\x013",
    "9223372036854775808",
]
STRING_VALUES_BY_COLUMN = {
    "vendorid": ["1", "1", "2", "2", "01", " 1 ", "", "1.0", "7"],
    "ratecodeid": ["1", "1", "1", "1", "01", "2", "99", "x"],
    "store_and_fwd_flag": ["N", "N", "Y", "n", ""],
    "trip_type": ["1", "2", "2.0"],
    "pulocationid": LOCATION_IDS,
    "dolocationid": LOCATION_IDS,
    "dispatching_base_num": ["B1", "B1", "b1", " B1 ", "bø2", "BØ2", "", " "],
    "affiliated_base_number": ["B1", "b1 ", "BØ2", "", "🚕 lent"],
    "sr_flag": ["1", "", None],
}
VALUES_BY_TYPE = {
    "int": [0, 1, 1, 1, 2, 2, 3, 6, 7, -1],
    "bigint": [0, 1, 1, 2, 3, 12, 264, 999],
    AMOUNT_TYPE: [
        "0.00",
        "0.50",
        "1.00",
        "1.01",
        "3.00",
        "7.00",
        "10.00",
        "10.01",
        "52.35",
        "-4.50",
        "9000.00",
    ],
    "double": [
        0.0,
        -0.0,
        1.005,
        -2.675,
        14.5,
        0.004999,
        1e16,
        1e300,
        float("nan"),
        float("inf"),
    ],
}


def _trips(
    rng: random.Random,
    feed: Feed,
    filenames: list[str],
    count: int,
    fractions: bool = True,
) -> list[dict]:
    def sample_value(name: str):
        return (
            None
            if rng.random() < 0.06
            else rng.choice(
                VALUES_BY_TYPE.get(feed.fields[name]) or STRING_VALUES_BY_COLUMN[name]
            )
        )

    non_timestamp_fields = [
        name for name, data_type in feed.fields.items() if data_type != TIMESTAMP_TYPE
    ]
    trips: list[dict] = []
    while len(trips) < count:
        pickup = datetime.fromisoformat(
            rng.choice(
                YELLOW_PARQUET_PICKUP_TIMES if feed is YELLOW_PARQUET else PICKUPS
            )
        )
        pickup += timedelta(
            seconds=rng.choice([0, 0, 1, 2, 30, 300, 600, 901])
            + rng.choice([0, 0, 0.5 * fractions])
        )
        dropoff = pickup.replace(microsecond=0) + timedelta(
            seconds=rng.choice(TRIP_DURATIONS_SECONDS)
        )
        timestamps = {feed.pickup: pickup, feed.dropoff: dropoff}
        record = {name: sample_value(name) for name in non_timestamp_fields} | {
            "filename": rng.choice(filenames)
        }
        record |= {
            name: None if rng.random() < 0.06 else timestamp
            for name, timestamp in timestamps.items()
        }
        trips.append(record)
        while rng.random() < 0.5:
            changed_field = rng.choice(non_timestamp_fields)
            trips.append(
                record
                | rng.choice([{}, {changed_field: sample_value(changed_field)}])
                | {"filename": rng.choice(filenames)}
            )
    return trips


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for feed in CSV_FEEDS:
        months = (
            month_range("2019-10", "2020-01")
            if feed is FHV
            else month_range("2019-10", "2020-04")
        )
        lines_by_file = {
            build_file_name(feed.service, month): []
            for month in months + month_range("2021-01", "2021-03")
        }
        for record in _trips(rng, feed, list(lines_by_file), 120, fractions=False):
            line = format_csv_line(feed, record).replace("\n", "")
            lines_by_file[record["filename"]].append(
                line.replace(".00,", ",") if rng.random() < 0.5 else line
            )
        valid_line = format_csv_line(
            feed,
            {
                feed.operator: "2",
                feed.pickup: "2019-10-05 10:00:00",
                "fare_amount": "7.5",
            },
        )
        quoted_lines = [
            '"a,""b"""' + valid_line[1:],
            '""' + valid_line[1:],
            'a"b' + valid_line[1:],
            valid_line + '"5',
            valid_line + '"',
        ]
        number_format_lines = [
            valid_line.replace("7.5", text) for text in ("+7.", ".505", "-0.005", "007")
        ]
        extra_column_lines = [
            valid_line + ",",
            valid_line + ',"x,' + "long " * 2000 + '"',
        ]
        invalid_timestamps = (
            "02-29 10",
            "02-30 10",
            "04-31 10",
            "11-31 10",
            "13-01 10",
            "10-05 24",
            "10-5 10",
            "10-05T10",
        )
        malformed_lines = [
            "",
            " ",
            valid_line[:-1],
            '"never, closed' + valid_line,
            ",".join(feed.fields),
        ]
        malformed_lines += [
            valid_line.replace("7.5", text)
            for text in ("1e3", " 7", "NaN", "7.5.1", ".", "9" * 17)
        ]
        malformed_lines += [
            valid_line.replace("10-05 10", text) for text in invalid_timestamps
        ]
        lines_by_file[build_file_name(feed.service, "2019-10")] += (
            malformed_lines + extra_column_lines + quoted_lines + number_format_lines
        )
        lines_by_file[build_file_name(feed.service, "2019-12")] += extra_column_lines
        lines_by_file[build_file_name(feed.service, "2020-01")] += (
            quoted_lines + number_format_lines
        )
        lines_by_file[build_file_name(feed.service, "2021-03")] += (
            quoted_lines + number_format_lines
        )
        if feed is GREEN:
            lines_by_file[
                build_file_name(feed.service, "2020-03")
            ] += extra_column_lines
        for filename, file_lines in lines_by_file.items():
            lines += [(filename, 1, ",".join(feed.fields).title())]
            lines += [
                (filename, 3 + 2 * index, text) for index, text in enumerate(file_lines)
            ]
    return [
        *lines,
        ("notes.csv", 1, 'a,"b,c"'),
        ("notes.csv", 2, "1,"),
        ("headless.csv", 2, "1"),
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    malformed_payloads = [
        None,
        "",
        "17",
        "null",
        '"ping"',
        "[{}]",
        '{"PULocationID":1',
        '{"PULocationID":1} x',
        "{},{}",
        "{'PULocationID':1}",
        '"{}" x',
        json.dumps(json.dumps("{}")),
        '{"PULocationID":01}',
    ]
    edge_case_payloads = [
        "{}",
        ' {"pulocationid":1}\n',
        '{"PULocationID":1.0,"DOLocationID":"3","tip_amount":"NaN"}',
        '{"PULocationID":9223372036854775808,"trip_distance":1e2,"tip_amount":[1],"lpep_dropoff_datetime":5}',
        '{"PULocationID":-3,"lpep_dropoff_datetime":"2019-02-30 10:00:00","more":{"PULocationID":2}}',
    ]
    messages = []
    for start in ("2019-03-10 01:30:00", "2019-11-03 00:30:00"):
        for _ in range(150):
            dropoff = datetime.fromisoformat(start) + timedelta(
                seconds=300 * rng.randrange(50) + rng.choice([0, 0, 1])
            )
            payload = json.dumps(
                {
                    "lpep_pickup_datetime": str(
                        dropoff
                        - timedelta(
                            seconds=rng.choice([*TRIP_DURATIONS_SECONDS, 700_000])
                        )
                    ),
                    "lpep_dropoff_datetime": str(dropoff),
                    "PULocationID": rng.choice([1, 1, 1, 264, 999, None]),
                    "DOLocationID": rng.choice([3, 3, None]),
                    "passenger_count": 1.0,
                    "trip_distance": rng.choice([2, 0.4, None]),
                    "tip_amount": rng.choice([1.25, 0, None]),
                }
            )
            payload = rng.choice([payload, json.dumps(payload)])
            sent_at = dropoff + timedelta(
                seconds=rng.choice(
                    [-0.000001, 0, 2.5, 61, 1800, 3600, 3600.000001, 90_000]
                )
            )
            messages += [
                (sent_at, payload),
                (sent_at, rng.choice(malformed_payloads + edge_case_payloads)),
            ]
            while rng.random() < 0.3:
                sent_at += timedelta(seconds=rng.choice([0, 2400, 3600, 3600.000001]))
                messages.append((sent_at, payload))
    rng.shuffle(messages)
    return [(message_id, *message) for message_id, message in enumerate(messages)]


def _generate_pages() -> list[tuple]:
    ride = {
        "vendor_name": "Zéphyr",
        "Trip_Pickup_DateTime": "2019-03-10 01:59:59",
        "Passenger_Count": 2,
    }
    ride |= {
        "Trip_Dropoff_DateTime": "2019-03-10 02:30:00",
        "Fare_Amt": 7,
        "Rate_Code": None,
    }
    camel_case_ride = {
        "tripPickupDateTime": "2019-06-01 10:00:00",
        "tripDropoffDateTime": "2019-06-01 09:58:59",
    }
    mistyped_ride = {
        "vendor_name": 5,
        "Passenger_Count": 2.0,
        "Fare_Amt": "7",
        "Trip_Pickup_DateTime": "soon",
        "paid": True,
    }
    nested_ride = {
        "extraStops": [{"zoneId": 3}, {"zoneId": 4}],
        "car": {"Seats": 4},
        "driverNote": "",
        "SurchargeAmt": 0.5,
    }
    bodies_by_page = {
        1: json.dumps([ride, ride, {}]),
        2: json.dumps([ride])[:-2],
        4: '{"error": "busy"}',
        5: json.dumps([ride, 3]),
        6: json.dumps([ride, None]),
        7: json.dumps([ride]) + " x",
        8: json.dumps([camel_case_ride, mistyped_ride, nested_ride]),
        9: "",
        11: "[ ]\n",
        12: json.dumps([ride]),
        13: "[]",
    }
    return list(bodies_by_page.items())


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)

    def generate_feed_trips(
        feed: Feed, months: tuple[str, ...], extension: str = "csv"
    ) -> list[dict]:
        return _trips(
            rng,
            feed,
            [build_file_name(feed.service, month, extension) for month in months],
            900,
        )

    months = ("2019-10", "2019-12", "2020-01", "2021-04")
    return write_tables(
        output_dir,
        green_trips=generate_feed_trips(GREEN, months),
        yellow_trips=generate_feed_trips(YELLOW, months),
        fhv_trips=generate_feed_trips(FHV, months),
        yellow_parquet_trips=generate_feed_trips(
            YELLOW_PARQUET, ("2024-01", "2024-03", "2024-07"), "parquet"
        ),
        taxi_zones=ZONE_ROWS,
        trip_csv_lines=_generate_csv_lines(rng),
        trip_messages=_generate_messages(rng),
        ride_pages=_generate_pages(),
    )
