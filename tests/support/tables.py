"""Builders for small test tables. All clients, notes and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ringlift.layout import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SOURCE_COLUMNS,
    SOURCE_HEADERS,
    TOP7_FEATURES,
    TOP12_FEATURES,
)
from ringlift.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

CATEGORY_VALUES = {name: ["no", "yes", "unknown"] for name in CATEGORICAL_FEATURES} | {
    "job": [
        "admin.",
        "student",
        "o'hara \\ ${user}",
        "técnico",
        "Ｚ",
        "\U0001f600",
        "",
    ],
    "contact": ["cellular", "telephone"],
}
EDGE_CASE_NUMBERS = [
    "+41",
    "037",
    "-.5",
    "5.",
    "2.7",
    "5.61E0",
    "\t3\xa0",
    "\u30007",
    "0",
    "100",
    "100.5",
    "-1",
    "1e30",
    "-1e307",
    "3,5",
    "1d",
    "0x1F",
    " ",
    "inf",
    "1e999",
    "٣",
    "1_0",
    "4\n",
    ".",
    "NA",
    " NA",
    "",
    None,
]
EDGE_CASE_STRINGS = [" yes\t", "Yes", "\xa0", " NA", "n/a", "never seen", "", None]
EDGE_CASE_NOTES = [
    'said "later"',
    "a,b",
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "back\\slash\\",
    '\\"',
    '"',
    '""',
    " padded ",
    "#1",
    "007",
    "再連絡",
    "\ufeffmark",
    "x" * 20_000,
    "NULL",
    "",
    None,
]


def get_arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])


def append_rows(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Atomically append a Parquet part file to a table, as an upstream feed would."""
    table_path = Path(data_dir) / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_path.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, get_arrow_schema(table)),
        table_path / f"_{file_name}",
    )
    (table_path / f"_{file_name}").rename(table_path / file_name)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all tables to `data_dir` and return its path. Rules and scorecards have default rows; other tables default to empty."""
    rows_by_table = {
        "input_rules": input_rules(),
        "scorecards": make_scorecards(),
    } | rows
    for table in SCHEMAS:
        append_rows(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def input_rules() -> list[dict]:
    rules = [
        {"feature": name, "allowed": CATEGORY_VALUES[name][:-1] + [None]}
        for name in CATEGORICAL_FEATURES[:-2]
    ]
    rules += [{"feature": "day_of_week"}, {"feature": "duration", "min_value": 0.0}]
    rules += [
        {"feature": name, "min_value": 0.0, "max_value": 100.0}
        for name in NUMERIC_FEATURES[:-3]
    ]
    rules += [
        {"feature": "cons_conf_idx"},
        {"feature": "euribor3m", "max_value": 100.0},
    ]
    return [rule | {"rule_order": 100 - order} for order, rule in enumerate(rules)]


def make_scorecards() -> list[dict]:
    rng = random.Random(1)
    rows = []
    for model, features in {
        "calls": ["campaign"],
        "top7": TOP7_FEATURES,
        "top12": TOP12_FEATURES,
        "all19": FEATURES,
    }.items():
        for feature in ("intercept", *features):
            for category in CATEGORY_VALUES.get(feature, [""]):
                weight = rng.uniform(-1, 1) / (20 if feature in NUMERIC_FEATURES else 1)
                rows.append(
                    {
                        "model": model,
                        "feature": feature,
                        "category": category,
                        "weight": weight,
                    }
                )
    return rows


def make_contact(contact_id: int, draw: random.Random, **overrides) -> dict:
    """Build a complete contact whose outcome depends on its call count, contact type and interest rate."""
    row = {
        name: draw.choice(CATEGORY_VALUES[name]) for name in CATEGORICAL_FEATURES
    } | {
        "contact_id": contact_id,
        "list_id": draw.choice([1, 1, 1, 2, 3, contact_id, None]),
        "called_at": datetime(2021, 11, 1) + timedelta(hours=draw.randrange(9_000)),
        "age": draw.choice([17, 18, 24, 25, 35, 46, 65, 99, 100, 107]),
        "duration": draw.randrange(500),
        "campaign": draw.choice(
            [-1, 0, 1, 1, 1, 2, 2, 2, 3, 3, 5, 6, 20, 21, draw.randrange(60)]
        ),
        "pdays": draw.choice([999, 999, 3, 6]),
        "previous": 0,
        "emp_var_rate": draw.choice([-0.0, 0.0, -1.75, 2.0]),
        "cons_price_idx": 93.1,
        "cons_conf_idx": draw.choice([-36.4, -40.0]),
        "euribor3m": round(draw.uniform(0.5, 5), 2),
        "nr_employed": draw.choice([5099.1, 5191.0, 5228.1]),
    }
    log_odds = (
        1
        - 0.3 * abs(row["campaign"] - 2)
        + (row["contact"] == "cellular")
        - 0.6 * row["euribor3m"]
    )
    subscribed = draw.random() < 1 / (1 + math.exp(-log_odds))
    return (
        row
        | {
            "y": (
                "yes"
                if subscribed
                else draw.choice(["no"] * 12 + ["YES", "yes ", "", None])
            )
        }
        | overrides
    )


def _inject_missing_value(row: dict, draw: random.Random) -> dict:
    column = draw.choice(list(SOURCE_COLUMNS))
    missing_values = (
        [None, math.nan, math.inf, -math.inf]
        if SOURCE_COLUMNS[column] == "double"
        else [None]
    )
    return row | {column: draw.choice(missing_values)} if draw.random() < 0.2 else row


def contact_feed(draw: random.Random) -> list[dict]:
    records = []
    for contact_id in [*range(560, 760), -(2**63), 2**63 - 1]:
        for revision in draw.sample(range(-1, 5), draw.randint(1, 3)):
            record = _inject_missing_value(
                make_contact(contact_id, draw, revision=revision), draw
            )
            delay = timedelta(
                days=draw.choice([0, 1, 1, 900]), microseconds=draw.randrange(2)
            )
            records += [
                record | {"sent_at": record["called_at"] + delay}
            ] * draw.choice([1, 1, 3])
    return draw.sample(records, len(records))


def _make_valid_cell(feature: str, draw: random.Random) -> str | None:
    value = draw.choice(
        CATEGORY_VALUES[feature][:-1]
        if feature in CATEGORICAL_FEATURES
        else ["0", "1", "2.7", "3", "5", "21", "1e2"]
    )
    return draw.choice([value, value, value, f" {value}\xa0", "NA", "", None])


def _make_edge_case_cell(feature: str, draw: random.Random) -> str | None:
    return draw.choice(
        EDGE_CASE_STRINGS if feature in CATEGORICAL_FEATURES else EDGE_CASE_NUMBERS
    )


def make_prospects(draw: random.Random) -> list[dict]:
    """Build two valid batches, one full of edge cases, and batches with 1, 50 and 51 invalid cells."""
    rows = []
    for batch_id, (size, num_invalid) in enumerate(
        [(120, 0), (3, 0), (90, None), (9, 1), (60, 50), (60, 51)]
    ):
        for position in range(size):
            cells = {
                name: (
                    _make_edge_case_cell if num_invalid is None else _make_valid_cell
                )(name, draw)
                for name in FEATURES
            }
            cells |= (
                {"age": "old"} if num_invalid and position >= size - num_invalid else {}
            )
            cells = {} if batch_id == 0 and position % 3 == 0 else cells
            note = EDGE_CASE_NOTES[position % len(EDGE_CASE_NOTES)]
            rows.append(
                cells
                | {
                    "prospect_id": len(rows),
                    "batch_id": batch_id,
                    "row_pos": position,
                    "note": note,
                }
            )
    return draw.sample(rows, len(rows))


def make_scenarios(draw: random.Random) -> list[dict]:
    rows = []
    for scenario_id in range(150):
        fields = {
            name: draw.choice([*CATEGORY_VALUES.get(name, ["2", " 3.5"]), " ", None])
            for name in TOP7_FEATURES + TOP12_FEATURES
        }
        fields |= {
            name: _make_edge_case_cell(name, draw)
            for name in draw.sample(sorted(fields), 2)
        }
        calls = draw.choice(["1", "2.7", "-0.5", draw.choice(EDGE_CASE_NUMBERS)])
        rows.append(
            fields
            | {
                "scenario_id": scenario_id,
                "form": draw.choice(["top7", "top12", "other"]),
                "calls": calls,
            }
        )
    return rows


def to_line_records(*files: list[str | None]) -> list[dict]:
    """Flatten files into numbered line records. None marks a missing line."""
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def make_export_files() -> list[list[str | None]]:
    header = ";".join(f'"{name}"' for name in SOURCE_HEADERS.values())

    def make_line(**overrides: str) -> str:
        return ";".join(
            overrides.get(name, '"no"' if dtype == "string" else "1")
            for name, dtype in SOURCE_COLUMNS.items()
        )

    numbers = [
        number
        for number in EDGE_CASE_NUMBERS
        if number is not None and "\n" not in number
    ]
    texts = [
        '"a;b"',
        '"say ""hi"""',
        'in"side',
        ' "x"',
        '"back\\"',
        '""',
        '"NA"',
        '"open',
        '"a"b',
        '"a" ',
        '"""',
    ]
    body = [
        make_line(age=number)
        for number in [*numbers, "2147483647", "2147483648", "-2147483648", "5.61E3"]
    ]
    body += [make_line(euribor3m=number) for number in numbers] + [
        make_line(job=text) for text in texts
    ]
    body += [make_line(y=text) for text in texts]
    body += [
        "",
        "\r",
        " ",
        header,
        make_line() + ";",
        make_line()[:20],
        make_line().replace(";", ","),
    ]
    return [
        [header, *body],
        [
            f"\ufeff{header}\r",
            make_line() + "\r",
            make_line(y="yes\r") + "\r",
            "\ufeff" + make_line(),
        ],
        [
            ";".join(reversed(SOURCE_HEADERS.values())),
            ";".join(reversed(make_line(age="33").split(";"))),
        ],
        [None, make_line()],
        [header.replace('"job"', '"age"'), make_line()],
        [header + ';"extra"', make_line() + ";1"],
        [header],
    ]


def make_upload_files() -> list[list[str | None]]:
    bom_header = "\ufeffref,age,default,note,age,Age\r"
    long_note = '"' + 'x""y,' * 4_000 + '"'
    return [
        [
            bom_header,
            '007," 41 ",no,"a,b",oops,NA\r',
            "\r",
            "8",
            ",,,,,",
            f"9,NA,,{long_note}",
        ],
        [
            "campaign,emp.var.rate,emp_var_rate,job",
            "2.7,1,x,student",
            "2.7,1,x,student",
            "",
            '3,+.5,"",admin.',
        ],
        ["age,job", "30,student", "101,Student", "abc, "],
        ["age,job"],
        ["age,job", "", "\r"],
        [None, "30,student"],
        [None, ""],
        ["age,job", "30,student", "30,student,"],
        ["age,job", '30,"student'],
        ['"age,job', "30"],
        ["", "only"],
        ["note", "nothing to score"],
        ["age", *["old"] * 60],
    ]


def dialer_scores(draw: random.Random) -> list[dict]:
    score_generators = {
        "smooth": lambda: draw.choice([draw.random()] * 9 + [None, math.nan, math.inf]),
        "tenths": lambda: draw.choice([0.0, -0.0, 0.0, 0.2, 0.3, 0.5, 0.9]),
        "Tenths": lambda: 0.5 + draw.randrange(4) * 1e-12,
        "flat": lambda: 0.25,
        "unusable": lambda: math.nan,
    }
    rows = [
        {"contact_id": n, "model": name, "score": score_generators[name]()}
        for name in score_generators
        for n in range(100, 611)
    ]
    return [*rows, {"contact_id": 1, "model": "single", "score": 0.7}]


def _to_legacy_record(row: dict, draw: random.Random) -> dict:
    legacy_fields = {
        "balance": draw.choice([0, -500, 10**9]),
        "pdays": draw.choice([-1, -1, 999]),
        "day": 5,
    }
    return row | legacy_fields | {"legacy_id": row["contact_id"], "y": row["y"] or "no"}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with missing values, ties, boundary values, special characters and malformed lines."""
    rng = random.Random(7)
    contacts = [make_contact(n, rng) for n in range(600)]
    contacts += [
        contacts[0] | {"contact_id": -n, "y": rng.choice(["yes", "no"])}
        for n in range(1, 300)
    ]
    return {
        "contacts": [_inject_missing_value(row, rng) for row in contacts],
        "legacy_contacts": [_to_legacy_record(row, rng) for row in contacts],
        "contact_feed": contact_feed(rng),
        "dialer_scores": dialer_scores(rng),
        "prospects": make_prospects(rng),
        "scenarios": make_scenarios(rng),
        "contact_lines": to_line_records(*make_export_files()),
        "upload_lines": to_line_records(*make_upload_files()),
    }


def make_uniform_tables() -> dict[str, list[dict]]:
    """Like `make_edge_case_tables`, but all contacts have identical features and none subscribed."""
    contacts = [
        make_contact(n, random.Random(3), campaign=2, y="no") for n in range(100, 200)
    ]
    legacy_contacts = [_to_legacy_record(row, random.Random(3)) for row in contacts]
    return make_edge_case_tables() | {
        "contacts": contacts,
        "legacy_contacts": legacy_contacts,
    }
