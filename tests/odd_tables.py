"""Small edge-case input tables. The malformed text in them is synthetic test data."""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

from epilake.schemas import ARCHIVE_FIELDS, INDICATORS
from tests.rows import case_row, country, line, make_distinct_locations, write_tables

EDGE_CASE_NAMES = [
    "Comma, Union of",
    'The "Quoted" Isles',
    "O'Brien's Rock",
    " Padded ",
    "Back\\slash\\",
    "Two\nlines",
    "群島 😀",
    "#Hash",
    "location",
    "null",
    "Long" * 100,
    "Twin",
    "TWIN",
]
EDGE_CASE_DATES = [None, "", "junk", "2024/2/3", "2024/02/30", "2024-02-03"]
EDGE_CASE_DATES += [" 2024/02/03", "2024/02/3\n"]
EDGE_CASE_REMARKS = [None, "", " ", '"', 'a,"b"\r\nc\\', "\ttab\t", "x" * 30_000]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "n/a",
        "12,5",
        "1d",
        "0x10",
        "1e999",
        "--1",
        "1\n",
        ".",
    ),
    *(
        "7",
        " 7.0 ",
        "+7.",
        ".5",
        "-0",
        "1.25E1",
        "12.50",
        "9223372036854775807",
        "1e19",
    ),
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case tables to ``data_dir`` and return its path."""
    rng = random.Random(7)
    countries = _make_countries(rng)
    names = [row["location"] for row in countries[2:]] + [
        None,
        "twin",
        "Twin ",
        "Newland",
        " ",
    ]
    refresh_names = [*names[4:], *names[:9], "Fresh"]
    return write_tables(
        data_dir,
        country_data=countries,
        covid_data=_make_case_history(rng, names),
        covid_refresh=[
            _make_case_report(rng, name, hours=9000) for name in refresh_names
        ],
        country_import=_make_import_lines(rng, names),
        covid_csv_lines=_make_archive_lines(),
    )


def _make_countries(rng: random.Random) -> list[dict]:
    rows = (
        make_distinct_locations(14)[1]
        + make_distinct_locations(9, 'North/South = 100% ≥ "it"')[1]
    )
    rows += [
        country(
            name,
            "Ombrasia",
            50 + n,
            (rng.uniform(0.3, 0.95), 700 * n + 700, 90 - 6 * n),
        )
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    rows += [
        country("", "Ombrasia"),
        country("World", None, 8_300_000_000, (0.8, 15_000, 58)),
        country("Blank continent", "", features=(0.55, 1, 1)),
        country("Only place", "007", features=(0.1, 0.3, 0.7)),
        country("Nobody", population=0),
        country("Uncounted", population=None),
        country("Lost point", features=(643, 992_639, 15_571), aged_65_older=12_064.0),
        country("Beyond repair", features=(1001, 5, 5), male_smokers=100.5),
        country("Negative", features=(-1, 0, -1)),
        country("Not finite", features=(math.nan, math.inf, -math.inf)),
        country("No indicators", "Frostmarch", features=(None, None, None)),
    ]
    for row in rows:
        for name in INDICATORS:
            row.setdefault(
                name, rng.choice([None, math.nan, 100.0, *range(5), rng.random()])
            )
    return rows


def _make_case_report(rng: random.Random, location: str | None, hours: float) -> dict:
    valid_date = f"2024/{rng.choice([1, 2, 3, 6]):02d}/{rng.choice([1, 2, 15, 28])}"
    return case_row(
        location,
        cases=rng.choice([None, 0, -1, 3_000_000_000, *range(40, 70)]),
        date=rng.choice(EDGE_CASE_DATES) if rng.random() < 0.15 else valid_date,
        hours=hours,
        continent=rng.choice([None, "", "Velmora", "Ombrasia"]),
        iso_code=rng.choice([None, "", "XA"]),
        total_deaths=rng.choice([None, 0, 1, 2]),
        total_deaths_per_million=rng.choice(
            [None, math.nan, math.inf, 1.2e8, 0.1, 3.0]
        ),
        remarks=rng.choice(EDGE_CASE_REMARKS) if rng.random() < 0.2 else None,
    )


def _make_case_history(rng: random.Random, names: list[str | None]) -> list[dict]:
    rows = [
        _make_case_report(rng, name, rng.uniform(-1500, 2500)) for name in names * 4
    ]
    duplicate_rows = [case_row("Only place", 77)] * 130
    timestamp_boundary_rows = [
        case_row("Twin", fetched_at=datetime(2024, 3, 31, 23, 59, 59, 999_999, UTC)),
        case_row(
            "Twin",
            date="1500/01/1",
            fetched_at=datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
        ),
    ]
    return rows + rows[:20] + duplicate_rows + timestamp_boundary_rows


def _make_import_lines(rng: random.Random, names: list[str | None]) -> list[dict]:
    locations = [*names[-20:], *names[-6:], "", "Unreported"]
    line_numbers = rng.sample(range(-5, 500), len(locations))
    return [
        line(
            line_no,
            location,
            rng.choice([None, "", "Velmora", "Newcontinent", " Velmora"]),
            rng.choice(EDGE_CASE_NUMBERS),
            **{name: rng.choice(EDGE_CASE_NUMBERS) for name in INDICATORS},
        )
        for line_no, location in zip(line_numbers, locations)
    ]


def _make_archive_lines() -> list[dict]:
    header = ",".join(ARCHIVE_FIELDS.names)
    lines_by_file = {
        "numbers.csv": [
            f'A,,,,"{cell}","{cell}","{cell}"' for cell in EDGE_CASE_NUMBERS[1:]
        ],
        "broken.csv": [
            *(
                None,
                "",
                " ",
                header,
                "a;b;c",
                "a,b",
                "a,b,c,d,1,2,3,4",
                '"open,b,c,d,1,2,3',
            ),
            *(
                'a"b,b,c,d,1,2,3',
                '"a"b,b,c,d,1,2,3',
                ' "a",b,c,d,1,2,3',
                '"',
                'a,b,c,d,1,2,"3"\n',
            ),
        ],
        "quoted.csv": [
            *(header, ",,,,,,", '"","","","","","",""', '"a,""b""",\\," c ", d ,1,2,3'),
            *(
                '"""",b,c,d,1,2,3',
                '"' + 'long "", ' * 5_000 + '",b,c,d,1,2,3',
                "a\nb,b,c,d,1,2,3",
            ),
        ],
        "typed.csv": [
            "1,+2, 3 ,2024-02-29,2147483648,-2147483648,NaN",
            "1,2,3.0,2023-01-01,1,2,",
        ],
        "repeated.csv": ["a,b,c,d,1,2,3"] * 3,
        "mixed.csv": [
            "1,2024-01-01,2023-02-29,2024-1-1,9223372036854775808,,",
            "x,5,,,1,,",
        ],
    }
    file_lines = [
        (name, text) for name, lines in lines_by_file.items() for text in lines
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in enumerate(file_lines)
    ]
