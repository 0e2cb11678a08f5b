"""A small register of edge cases. All test data is synthetic, including the corrupt values."""

import random

from tests.support import raw_row, update_row

NBSP = "\N{NO-BREAK SPACE}"

IDS = [
    *range(1, 140),
    "07",
    "7.0",
    " 7 ",
    "+8",
    "9,9",
    "1 0",
    "-0",
    -3,
    -3,
    None,
    "",
    "  ",
    "A-17",
    "4e5",
    ".5",
    2**53,
    2**53 + 1,
    2**53 + 1,
    2**63 - 1,
    2**63,
    -(2**63),
]
MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "\t",
    NBSP,
    "—",
    "NaN",
    "inf",
    "1e999",
    "1.5d",
    "0x1p3",
    "1_000",
    "1,2.3",
    "١٢",
    "12\N{LINE SEPARATOR}",
]
YEARS = [
    1799,
    1800,
    "1799.9",
    1969,
    1970,
    "1 979",
    "1980.0",
    "1,98e3",
    2020,
    "2025.9",
    2026,
    -1970,
    3e9,
]
SQUARES = [
    0,
    "-0",
    -5,
    0.001,
    60,
    "60,01",
    76,
    76,
    76,
    344.4,
    "2 661.10",
    f"2{NBSP}661,1",
    7e6,
    7e6,
    "1e12",
]
POPULATIONS = [0, -2, 1, 4, "12.9", 55, 147, 2**31 - 1, 2**31 - 1, 2**31, "-0.5"]
SERVICE_IDS = [7001, "7001.0", 102, 5, -1, 2**53 + 1, 2**63, "9e18"]
POSITIONS = [
    *((55.75 + step / 3001, 37.61 + step**2 / 70001) for step in range(12)),
    (55.75, 37.61),
    (55.75, 37.61),
    (37.61, 55.75),
    (0, 0),
    ("-0", 0),
    (0, 10),
    (43.1, 131.9),
    (131.9, 43.1),
    (95, 200),
    (-33.4, -70.6),
    (65, 179.9995),
    (65, -179.9991),
    (90, 0),
    (89.9994, 120),
    (1e300, 5),
    (55.75, None),
    ("—", 37.61),
]
REGIONS = [
    *["Север"] * 6,
    " Север ",
    "север",
    "Север\t",
    "Cевер",
    "Юг",
    "Юг",
    "a/b=c%",
    "..",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
    "Я" * 300,
    "😀",
    "\N{FULLWIDTH TILDE}",
    None,
    " ",
]
LOCALITIES = ["Бор"] * 8 + [
    "бор",
    "БОР",
    "Бoр",
    "Бр",
    "Боры",
    "Обр",
    "Омск",
    "Омск",
    "Томск",
    "Я",
    "Ю",
    "Бор😀",
    None,
    "",
]
ADDRESSES = [
    "ул. Мира, д. 7, к. 2",
    "УЛ.МИРА ,  Д.7 К.2",
    "с. Яр, пер. Новый, д. 14/2",
    "Мира 7",
    "д. , д. 5, пр-кт. им. Ленина",
    " Б-Р . Южный,к.А",
    "ул\t. Мира, д 3",
    "наб.",
    "...",
    "стр. 3, ул. 8 Марта\nд. 1",
    None,
    " ",
    *(f"мкр. Лесной, д. {number}" for number in range(25)),
]
DESCRIPTIONS = [
    None,
    " ",
    "null",
    "Построен в 1961 году.",
    "был ПОСТРОЕН В 1700 ГОДУ, перепостроен в 1990 году",
    "построен  в 1950 году",
    'дом "Заря", \\ путь\r\nвторая строка 😀',
    "длинный " * 6000,
    "длинный " * 6000 + "!",
]
CHANGE_TIMESTAMPS = [
    None,
    "1969-12-31 23:59:59.999999",
    "2024-12-15",
    "2025-01-31 23:59:59.999999",
    "2025-02-01",
    "2025-03-10 10:00",
    "2025-03-10 10:05",
    "2025-03-10 10:20",
    "2025-03-10 10:40",
    "2025-03-10 11:00",
    "2025-03-10 11:30",
    "2025-06-30 23:59",
    "2025-07-01",
]
PUBLISH_TIMESTAMPS = [
    "2025-01-05",
    "2025-02-02",
    "2025-02-02 00:00:00.000001",
    "2025-03-11 10:05",
    "2025-07-01",
]


def _values(rng):
    def sample_number(choices):
        return rng.choice(MALFORMED_NUMBERS if rng.random() < 0.15 else choices)

    latitude, longitude = rng.choice(POSITIONS)
    return {
        "latitude": latitude,
        "longitude": longitude,
        "maintenance_year": sample_number(YEARS),
        "square": sample_number(SQUARES),
        "population": sample_number(POPULATIONS),
        "region": rng.choice(REGIONS),
        "locality_name": rng.choice(LOCALITIES),
        "address": rng.choice(ADDRESSES),
        "full_address": rng.choice(ADDRESSES),
        "communal_service_id": sample_number(SERVICE_IDS),
        "description": rng.choice(DESCRIPTIONS),
    }


def make_edge_case_tables(seed=0):
    """Generate two exports and an update feed, keyed by table name."""
    rng = random.Random(seed)
    current = [
        raw_row(house_id, **_values(rng)) for house_id in IDS + rng.choices(IDS, k=60)
    ]
    current += rng.choices(current, k=20) + [raw_row(), raw_row(" ", region="  ")]
    prior = rng.sample(current, 150) + [
        raw_row(house_id, **_values(rng)) for house_id in range(120, 170)
    ]
    prior += [{**row, "square": "99"} for row in rng.sample(current, 20)]

    # A few hot keys switch between a small set of states, so many of their updates are no-ops.
    states = [
        _values(rng),
        _values(rng),
        {name: value for name, value in current[0].items() if name != "house_id"},
    ]
    updates = []
    for update_id in rng.sample(range(1000), 260):
        is_hot_key = rng.random() < 0.6
        updates.append(
            update_row(
                update_id,
                rng.choice(
                    [1, 2, 3, 4, 5, 6, 900, 901] if is_hot_key else [*IDS, 902, 903]
                ),
                rng.choice(CHANGE_TIMESTAMPS),
                rng.choice(PUBLISH_TIMESTAMPS),
                withdrawn=rng.random() < 0.2,
                **(rng.choice(states) if is_hot_key else _values(rng)),
            )
        )
    return {
        "houses_raw": current,
        "houses_prior": prior,
        "house_updates": updates + rng.choices(updates, k=30),
    }
