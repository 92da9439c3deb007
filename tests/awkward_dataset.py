"""A small dataset of edge cases and malformed records.

All personal data and corrupted text in it is synthetic.
"""

import json
from collections.abc import Container
from pathlib import Path

from feedweir.schemas import HISTORY_FIELDS, SOURCE_HEADER
from feedweir.sources.dataset import TABLE_SCHEMAS
from tests.helpers import (
    timestamp_at,
    make_employee,
    make_message,
    make_patient,
    write_parquet,
)

NAN = float("nan")
MAX_BIGINT = 2**63 - 1
NAMES = [
    "",
    "  ",
    " padded\t",
    "Doe, J",
    'say "NaN"',
    '"NaN"',
    "NaN",
    "two\nlines",
    "two\r\nlines",
    "back\\slash",
    'comma, \\"and\\',
    "\\N",
    "~7",
    '{"a":"~1"}',
    'x":"1',
    "[1]",
    "Ünï 🌿\u00a0",
    "long 🌿" * 3000,
]
MEASURE_VALUES = [
    6.99999999,
    -6.9,
    "6.5",
    " 85",
    "+7",
    "7.",
    ".5",
    "1e2",
    "",
    "NaN",
    NAN,
    None,
    True,
    3e10,
    1e39,
    200,
    0,
]
NESTED_VALUES = [{"z": "1", "a": [1.5, "2", {"b": "-"}]}, [1, None]]
IDS = [
    "007",
    7.0,
    "7.5",
    "7e0",
    -3,
    9_000_000_001,
    9_000_000_001.0,
    MAX_BIGINT,
    MAX_BIGINT + 1,
    "T-7",
    None,
    NAN,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "42",
    "null",
    '"text"',
    "ping",
    "[1]",
    "[null]",
    '[{"ID":1},2]',
    '{"ID":1,"Age":{"a":',
    '{"ID":1,"Name":"cu',
    '{"ID":1,"Note":"raw\nline break"}',
    '{"ID":1,"Note":"bad \\q escape"}',
    '{"ID":1,"Name":"Infinity","Age":-Infinity}',
    '{"ID":1,"Age":NaN,"BMI":+INF}',
]
BIRTH_DATES = [
    "4/4/1997",
    " 4/5/1990",
    "29/2/1996",
    "2/29/1996",
    "29/2/1997",
    "1965-05-23",
    "1965-13-01",
    "5/1990",
    "",
]
RESPONSE_BODIES = [
    "[]",
    "{}",
    "[{}]",
    '{"notice":"closed"}',
    "<html>Feed unavailable</html>",
    *MALFORMED_PAYLOADS,
]


def _make_polls() -> list[tuple]:
    def make_body(*records, **json_options) -> str:
        return json.dumps(list(records), **json_options)

    without_bmi = {
        name: value for name, value in make_patient(1).items() if name != "BMI"
    }
    responses_by_feed = {
        1: [
            make_body(
                *(
                    make_patient(i, Name=name, response=name)
                    for i, name in enumerate(NAMES)
                )
            ),
            make_body(
                make_patient(1, Age=62),
                make_patient(2, Age=0.5, Diabetes=1),
                make_patient(2, Age=9),
                indent=2,
            ),
            make_body(
                make_patient(1, Age=62, BloodGlucose_Level=85.0),
                make_patient(2, Age=9, Site=4),
            ),
            *RESPONSE_BODIES[:4],
            make_body(without_bmi | {"bmi": 20.5}),
            make_body(without_bmi, make_patient(3, BMI=None, Name=NAN, response=NAN)),
            "\n " + json.dumps(make_patient(2, response=7)) + "\r\n",
            make_body(*(make_patient(record_id) for record_id in IDS)),
            make_body(make_patient(NAN), make_patient(10_000_000), make_patient(None)),
            *(
                make_body(
                    make_patient(1), make_patient(2, Age=value, Hypertension=value)
                )
                for value in MEASURE_VALUES + NESTED_VALUES
            ),
            *RESPONSE_BODIES,
        ],
        2: [None, make_body(make_patient(5))],
        3: [
            make_body(
                make_employee(1), make_employee(2, salary=NAN, dept=NAN, name=" ")
            ),
            make_body(make_employee(1, salary="9")),
            make_body(make_patient(1)),
        ],
        99: [make_body(make_patient(1, response="of an unlisted feed"))],
    }
    polls = [
        (
            feed_id,
            poll_no,
            1000 * feed_id + poll_no,
            timestamp_at(-poll_no),
            None if body is None else 200,
            body,
        )
        for feed_id, bodies in responses_by_feed.items()
        for poll_no, body in enumerate(bodies, start=1)
    ]
    retries = [
        (1, 1, 1500, timestamp_at(0), 503, make_body(make_patient(1))),
        (2, 1, 2500, timestamp_at(0), 200, make_body(make_patient(6))),
    ]
    sparse_polls = [
        (
            5,
            poll_no,
            5000 + i,
            timestamp_at(i),
            200,
            make_body(make_patient(i // 2, Age=i)) if i % 3 == 0 else "",
        )
        for i, poll_no in enumerate([1, 4095, 4096, 4097, 9000, 20000, 20001])
    ]
    return [*retries, *sparse_polls, *reversed(polls)]


def _make_patient_messages() -> list[dict]:
    keyed_payloads = [
        *(
            (i, make_patient(i, Name=name, Gender=name[:9]))
            for i, name in enumerate(NAMES)
        ),
        *(
            (20, make_patient(20, **{field: value}))
            for field in ("Age", "Hypertension")
            for value in MEASURE_VALUES + NESTED_VALUES
        ),
        *((7, make_patient(record_id)) for record_id in IDS),
        *((None, value) for value in MALFORMED_PAYLOADS),
        ("", {}),
        (" 8", make_patient(8, Site=4, Note=None, bmi=1)),
        ("8", '{"ID":8,"Age":6.10,"BMI":1e2,"Name":"\\u0031\\u00e5"}'),
        (b"\xff", b'{"ID":9,"Name":"bad \xff byte"}'),
        (b"\xfe", b'{"ID":9,"Name":"bad \xff byte"}'),
        (
            "\t30 ",
            {"id": " 30.0", "AGE": "6.50", "name": "7", "gender": "a", "GENDER": "b"},
        ),
        (
            31,
            {
                "ID": 31,
                "Hypertension": "1.0",
                "Heart_Disease": 0.0,
                "Name": "INFO: Infinity",
            },
        ),
        ("ab", "c"),
        ("a", "bc"),
    ]
    payload_cases = [
        make_message(
            3 * i + i // 7, value, key, seconds=i, topic=topic, partition=i % 2
        )
        for topic in ("patients_live", "patients_trial")
        for i, (key, value) in enumerate(keyed_payloads)
    ]
    offsets = [
        0,
        63,
        64,
        65_535,
        65_536,
        65_537,
        200_000,
        2**33,
        2**33 + 1,
        2**33 + 3,
        2**40,
        2**41,
    ]
    event_times = [
        0,
        300,
        600.000001,
        5000,
        4400,
        4399.999999,
        1200,
        1200,
        900,
        -86_400,
        1800,
        1800.000001,
    ]
    glucose_levels = [250, 250, 100, 200, 5000, 250, 199.9, 250, 250, 100, 250, 250]
    walk_in_messages = [
        make_message(
            offset,
            make_patient(9999, BloodGlucose_Level=glucose_level),
            9999,
            event_time + time_shift,
            topic,
            partition=2,
        )
        for topic, time_shift in (("patients_live", 0), ("patients_trial", 600))
        for offset, event_time, glucose_level in zip(
            offsets, event_times, glucose_levels
        )
    ]
    return [*reversed(walk_in_messages), *payload_cases]


def _make_employee_messages() -> list[dict]:
    keyed_payloads = [
        (1, None),
        (1, make_employee(1)),
        (1, make_employee(1, salary=52000.0, name="Renamed")),
        (1, make_employee(1, dept=None)),
        (1, make_employee(1)),
        (1, None),
        (1, None),
        ("1.0", make_employee(1)),
        (2, make_employee(2, salary="1e2")),
        (2, None),
        (3, make_patient(3)),
        (3, "{broken"),
        (900, {"name": None}),
        (" 4", make_employee(4)),
        *((50 + i, make_employee(i, name=name)) for i, name in enumerate(NAMES)),
        *((None, value) for value in RESPONSE_BODIES),
        (None, {"response": "some words"}),
        (None, {"ID": 1}),
        (
            None,
            json.dumps(
                [
                    make_employee(1),
                    make_patient(2, BMI=NAN, Name=" x "),
                    {"ID": 3},
                    {"Age": None},
                ],
                indent=1,
            ),
        ),
    ]
    return [
        make_message(i, value, key, i // 2 * 400, "staff", i % 3)
        for i, (key, value) in enumerate(keyed_payloads)
    ]


def _make_patient_files() -> list[tuple]:
    def make_line(record_id="1", name="Test Person", age="62", suffix=",0") -> str:
        return f"{record_id},{name},Female,{age},0,0,never,36.39,6.1,85{suffix}"

    header = ",".join(SOURCE_HEADER)
    quoted_names = ['"' + name.replace('"', '""') + '"' for name in NAMES]
    csv_texts = [
        "\n".join([header, *(make_line(name=name) for name in quoted_names)]) + "\n",
        "\ufeff"
        + "\r\n".join(
            [
                header,
                "",
                make_line("007", age="0.5"),
                "",
                *(make_line(name=name) for name in quoted_names),
            ]
        ),
        "\n".join(
            [
                "",
                header,
                make_line(age="n/a"),
                "1,Short",
                make_line(suffix=",0,,extra"),
                ",,",
                '""',
                "  ",
                make_line(suffix=","),
                "",
            ]
        ),
        "\n".join(
            [
                header.removesuffix(",Diabetes"),
                make_line("9000000001", age="1e2", suffix=""),
                make_line("+5", age="3e10", suffix=""),
            ]
        ),
        "\r\n".join(
            [
                header + ",Site",
                make_line(" 2", suffix=",1,North"),
                make_line("2.0", " x ", "-6.9", ",1.0,"),
                "",
            ]
        ),
        "Name,ID,age\nSwapped,4,#1\n",
        f'{header}\r\n{make_line()}\n{make_line(suffix=",1")}\r\n\r\n{make_line(suffix=",")}"1"\r\n',
        f"{header}\n{make_line()}\r\n\r\n{make_line()}",
        "\ufeff\n\r\n" + header + "\n" + make_line(),
        header,
        header + "\r\n",
        "",
        "",
        "\ufeff",
        "\n\n",
    ]
    return [
        (40 - i, f"intake/{i}.csv", text)
        for i, text in enumerate([*csv_texts, csv_texts[0]])
    ]


def _number_lines(lines_by_file: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, line_no, text)
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_history_lines() -> list[tuple]:
    numeric_edge_cases = [
        "62.0",
        "0.75",
        "-6.9",
        "7.",
        "1e2",
        " 5",
        "",
        "\\N",
        "NaN",
        "99999999999",
        "1e39",
    ]
    return _number_lines(
        {
            2: [
                "50,20.5,100,1,Male,7.0,0,0,9999,Walk In,never",
                '50,\\N,100,0,,30,0,0,7.9,"Doe, J",never,extra',
            ],
            1: [
                ",".join(HISTORY_FIELDS),
                "",
                "40,22.0",
                "51,21.5,101,0,Male,5.0,0,0,9999,Walk In,never",
                "30,25,90,9, padded ,5.5,0,0,500,\\N,",
                *(
                    f"{value},{value},{value},{value},Female,{value},0,0,{i},Test Person,never"
                    for i, value in enumerate(numeric_edge_cases)
                ),
            ],
        }
    )


def _make_landing_lines() -> list[tuple]:
    def make_line(name: str, age="62.0", gender="Female") -> str:
        return f"{age},36.39,85,{gender},6.1,0,0,7,{name},never"

    names = [
        '"Doe, J"',
        '"say \\"hi\\""',
        '""',
        "back\\slash",
        '"a,\\\\"',
        "\\N",
        " padded ",
        "🌿",
    ]
    return _number_lines(
        {
            1: [make_line(name) for name in names],
            2: [
                ",,,,,,,,,",
                "",
                "#1,2",
                make_line("A", "1e2", ""),
                make_line("A", "NaN", '" Male "'),
                make_line("A", "0.75") + ",extra",
            ],
            3: [make_line("Uncommitted"), '62.0,36.39,85,Male,6.1,0,0,8,"Cut, sh'],
            4: [
                make_line("Twice"),
                make_line("Twice"),
                '7,"Doe, J",62.0,Male,0,0,,36.39,6.1,85',
            ],
        }
    )


def _make_patients() -> list[tuple]:
    typical_rows = [
        (
            i,
            "Test Person",
            ["Female", " MALE "][i % 2],
            3.0 * i,
            i % 2,
            0,
            "never",
            20.0 + i % 7,
            5.0 + i % 5 / 2,
            90 + 7 * i,
            int(i % 3 == 0),
        )
        for i in range(30)
    ]
    edge_case_rows = [
        (-i, name, name[:9], NAN, 9, None, name[:3], 1e7, 0.0001, 3, 1)
        for i, name in enumerate(NAMES)
    ]
    return [
        *typical_rows,
        *typical_rows[:3],
        *edge_case_rows,
        *edge_case_rows[:2],
        (None,) * 11,
        (MAX_BIGINT, None, None, 120.0, 0, 0, "", 10.0, 20.0, 1000, 9),
    ]


def _make_employees() -> list[tuple]:
    def make_row(
        record_id,
        email,
        dept="Nursing",
        title="Assistant",
        salary=52000,
        name="Test Person",
    ) -> tuple:
        return record_id, "31/2/1990", dept, email, "Male", title, name, salary

    transitively_linked_rows = [
        make_row(100 + 7 * (i + step) % 40, f"link{i}@staff.example")
        for i in range(39)
        for step in (0, 1)
    ]
    shared_email_rows = [
        make_row(
            2000 + i, " Desk@Staff.example", " nursing", salary=i * 7000, name=name
        )
        for i, name in enumerate(NAMES)
    ]
    return [
        *transitively_linked_rows,
        *shared_email_rows,
        *[make_row(1, "desk@staff.example")] * 2,
        make_row(1, "", salary=-1),
        make_row(2, "", None, None, None),
        make_row(3, None, "", "Chief", MAX_BIGINT),
        make_row(-1, None, None, "chief", MAX_BIGINT - 1),
        make_row(-1000, "a@staff.example", "Unpaid", salary=0),
        make_row(-MAX_BIGINT - 1, "b@staff.example"),
        make_row(None, "a@staff.example"),
        make_row(None, "b@staff.example"),
        (None,) * 8,
        *((3000, dob, *(None,) * 6) for dob in BIRTH_DATES),
    ]


def make_edge_case_tables() -> dict[str, list]:
    return {
        "feeds": [
            (
                feed_id,
                f"https://site-{feed_id}.example/api",
                "employee" if feed_id == 3 else "patient",
                10 if feed_id % 2 else 60,
            )
            for feed_id in range(1, 6)
        ],
        "feed_polls": _make_polls(),
        "patient_messages": _make_patient_messages(),
        "employee_messages": _make_employee_messages(),
        "consumer_offsets": [
            (1, "csv_text", "patients_live", 0, 90, timestamp_at(0)),
            (2, "csv_text", "patients_live", 0, 40, timestamp_at(1)),
            (3, "csv_text", "patients_live", 0, 200, None),
            (1, "csv_text", "patients_live", 1, 50, None),
            (1, "csv_text", "patients_live", 2, 65_537, timestamp_at(0)),
            (1, "csv_text", "patients_live", 9, 5, timestamp_at(0)),
            (1, "csv_int", "patients_trial", 2, MAX_BIGINT, timestamp_at(0)),
            (1, "csv_int", "retired_topic", 0, 1, timestamp_at(0)),
            (2, "csv_int", "retired_topic", 0, 1, timestamp_at(5)),
        ],
        "patient_files": _make_patient_files(),
        "history_lines": _make_history_lines(),
        "landing_lines": _make_landing_lines(),
        "landing_commits": [
            (1, 0, timestamp_at(-86_400)),
            (2, 2, timestamp_at(0)),
            (4, 3, timestamp_at(0)),
            (4, 3, timestamp_at(0)),
            (5, 5, timestamp_at(9)),
        ],
        "patients": _make_patients(),
        "employees": _make_employees(),
    }


def write_dataset(
    folder: Path, tables: dict[str, list], skip: Container[str] = ()
) -> str:
    """Write each table not in `skip` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        if name not in skip:
            write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)
