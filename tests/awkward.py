"""Generate a small, complete set of synthetic test tables in which nearly every row is an edge case."""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from casewright.columns import CRITERIA
from tests.builders import (
    COLUMN_ALIASES,
    RawCell,
    make_arrow_table,
    make_report_spec,
    utc_datetime,
    workbook,
)

PRODUCTS = ["Hot", "Hot", "Hot", "hot", "", "5 mg/ml 0.5%", "pédiatrique 💊"]
CASE_IDS = [
    None,
    "",
    "7",
    "07",
    "7 ",
    "7.0",
    *["HOT"] * 30,
    *[f"C{number}" for number in range(50)],
]
BAD_DATES = [
    "20230229",
    "00000101",
    "202401",
    " 20240115",
    "20240115\n",
    "2024-3-7",
    "15/01/2024",
    "",
    None,
]
BAD_DATES += [
    "2024-01-15 24:00:00",
    "2024-01-15T10:00:00",
    "٢٠٢٤٠١١٥",
    "20240115.0",
    "2024-0115",
]
AGES = [
    "0",
    "-0",
    "17",
    "17.5",
    "64",
    "64.0",
    " 64 ",
    "120",
    "121",
    "-3",
    ".5",
    "5.",
    "1e2",
    "1e999",
    "45d",
    "NaN",
]
AGES += ["Infinity", "٤٥", "4,5", "\t9", "", None, *["64"] * 12]
TERMS = [
    "Rash",
    "Rash",
    "Rash",
    "rash",
    " Rash",
    "Skin rash",
    'Say "ah"',
    "a\\b",
    "Type 2",
    "COVID-19",
    "Dose 1,000",
]
TERMS += [
    "Line\nbreak",
    "{} %s $1",
    "12345",
    "total_cases",
    "Émèse",
    "💥",
    "ｚ",
    "",
    None,
]
TERMS += ["Rassh", "Rsah", "Emèse"]
KNOWN_KEYS = [
    "reporting_period",
    "case_volume",
    "demographics",
    "top_reactions",
    "top_serious_reactions",
    "outcomes",
]
KNOWN_KEYS += ["serious_cases_count", "serious_criteria"]

COUNTS = {
    "case_volume": {"total_cases": 8, "serious_cases": 1, "non_serious_cases": 7},
    "top_reactions": {
        "Rash": 4,
        "Skin rash": 3,
        "Type 2": 1024,
        "a+b (c)": 9,
        "ha ha": 2,
        "Émèse": "5",
    },
    "top_serious_reactions": {"rash": 10, "Pain": 2.0},
}
PACKETS = [
    *[json.dumps(COUNTS), json.dumps(COUNTS, indent=2, ensure_ascii=False)] * 6,
    '{"a": [1, {"b": "said \\"2,000\\"\\n8"}, [[-5, 22.0, 1e2]]], "c": null, "d": true, '
    '"65+": "\\u0031\\u0032 \\u00e95"}',
    '{"case_volume": {"total_cases": "8"}, "n": 1, "it\'s": "a\\\\"}',
    '{"case_volume": {"total_cases": 8.0}, "x": {"case_volume": {"total_cases": 8}}, "top_reactions": [4]}',
    '{"case_volume": {"total_cases": 0}, "top_reactions": 3, "top_serious_reactions": {"Rash": 1}}',
    json.dumps({"case_volume": {"total_cases": 3 * 10**45}, "n": 2 * 10**45}),
    *['[4, "3"]', "4", '"3 and 4"', "{}", "", None],
    # Deliberately corrupted JSON.
    *[
        '{"n": 4',
        '{"n": 4} 3',
        '{"n": 4}]',
        "{'n': 4}",
        '{"n": 04}',
        '{"n": NaN, "m": 4}',
        '{"n\n": 4}',
        "4,3]",
    ],
]
PHRASES = [
    "Rash 4",
    "rash with 3 reports",
    "Skin rash (4)",
    "SKIN  RASH, 3",
    "Type 2,345",
    "type 2 in 1,024",
    "1024",
]
PHRASES += [
    "a+b (c) 8",
    "ha ha ha 7",
    "Rashes 9",
    "Rash" + " " * 19 + "6",
    "Rash" + " " * 20 + "6",
]
PHRASES += ["Émèse 1", "pain 3"]
PHRASES += [
    "12.5%",
    "13%",
    "12%",
    "87.50%",
    "66.7%",
    "66.6%",
    "100%",
    "٣%",
    "8 %",
    "66." + "6" * 40 + "7%",
    "2,000",
]
PHRASES += [
    "-5",
    "22",
    "22.0",
    "65",
    "12",
    "é5",
    "5²",
    "é5",
    "x_1",
    "1234.56",
    "12,34,567",
    "１２",
    "COVID-19",
]
FAILED_TEXTS = [
    None,
    "",
    "[Error generating content: 429 busy]",
    "[Error generating content: timed out]",
]


def _random_timestamp(rng):
    return utc_datetime(rng.randint(2023, 2026), rng.choice([1, 7]), 1) + timedelta(
        microseconds=rng.choice([-1, 0, 10**10])
    )


def _day(rng):
    return rng.choice(
        [date(2022, 1, 1), date(2022, 12, 25), date(2023, 12, 20)]
    ) + timedelta(rng.randrange(30))


def _random_date_string(rng):
    date_format = rng.choice(["%Y%m%d", "%Y-%m-%d", "%Y-%m-%d 23:59:59"])
    return (
        rng.choice(BAD_DATES) if rng.random() < 0.2 else _day(rng).strftime(date_format)
    )


def _random_sheet_row(rng):
    return {
        "id": rng.choice(CASE_IDS),
        **{
            name: _random_date_string(rng)
            for name in ("receivedate", "receiptdate", "transmissiondate")
        },
        "serious": rng.choice(
            [
                "serious",
                "SERIOUS",
                "Serious",
                "not serious",
                "Not Serious",
                " serious",
                "1",
                None,
            ]
        ),
        "age": rng.choice(AGES),
        "unit": rng.choice(["year", "Month ", "day", "decade", "eon", None]),
        "sex": rng.choice(
            ["female", "female", "female", "Female", "male ", "", "NaN", None]
        ),
        "country": rng.choice(["FR"] * 6 + ["fr", "NA", "DE", "ES", "IT", "", None]),
        "reaction": rng.choice(TERMS),
        "outcome": rng.choice(
            ["fatal", "Fatal", "fatal ", "recovered,unknown", "", None]
        ),
        **{
            name: rng.choice(["yes", "YES", "yes ", "no", "Y", None])
            for name in CRITERIA
        },
        "duplicate_of": (
            rng.choice([*CASE_IDS[:6], *CASE_IDS[35:], "nobody"])
            if rng.random() < 0.08
            else None
        ),
    }


def _generate_rows(rng):
    rows = [
        _random_sheet_row(rng)
        | {"product": rng.choice(PRODUCTS), "loaded_at": _random_timestamp(rng)}
        for _ in range(700)
    ]
    duplicate_fields = {
        "product": "Twins",
        "sex": "male",
        "country": "FR",
        "reaction": "Rash",
    }
    rows += [
        duplicate_fields
        | {
            "id": f"T{n}",
            "age": rng.choice(AGES[:7]),
            "receivedate": _random_date_string(rng),
        }
        for n in range(60)
    ]
    rows += [{"product": "Blank"}]
    return [
        row | {"row_seq": row_seq}
        for row, row_seq in zip(rows, rng.sample(range(-400, 4_000), len(rows)))
    ]


def _generate_sheets(rng):
    yield from (
        [],
        [["safetyreportid"]],
        [["serious"], ["serious"]],
        [["SafetyReportID", " safetyreportid\t"], [1, 2]],
    )
    for num_rows in (0, 1, 5, 5, 5, 49, 50, 51, 120):
        columns = [
            "id",
            *rng.sample(
                [name for name in _random_sheet_row(rng) if name != "id"],
                rng.randint(3, 16),
            ),
        ]
        rng.shuffle(columns)
        header = [
            rng.choice(["{}", " {}\t", "\xa0{}"]).format(
                COLUMN_ALIASES.get(name, name).title()
            )
            for name in columns
        ]
        yield [
            [*header, " ", ""],
            *[
                [row[name] for name in columns]
                for row in (_random_sheet_row(rng) for _ in range(num_rows))
            ],
        ]


def _generate_workbooks(rng):
    cells = [
        20240115,
        64.5,
        date(2024, 1, 15),
        RawCell('s="2"><v>45306.75</v>'),
        RawCell('s="3"><v>45306</v>'),
    ]
    cells += [RawCell('t="e"><v>#DIV/0!</v>'), RawCell('s="1">'), None, "NA"]
    cells += [RawCell('t="inlineStr"><is><r><t>2024-</t></r><r><t>02-03</t></r></is>')]
    mixed_types = workbook(
        [
            ["safetyreportid", *[None] * 30, "receivedate"],
            *[[None] * 31 + [cell] for cell in cells],
        ]
    )
    # Deliberately corrupted files.
    corrupted = [
        b"",
        mixed_types[:300],
        b"<html></html>",
        workbook([], {"xl/worksheets/sheet2.xml": "<worksheet><row>"}),
    ]
    return [
        *map(workbook, _generate_sheets(rng)),
        mixed_types,
        mixed_types,
        workbook([[], ["safetyreportid"], [1]]),
        *corrupted,
    ]


def _generate_csv_files(rng):
    for sheet in _generate_sheets(rng):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]), quoting=quoting
        ).writerows(sheet)
        yield buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))
    yield b'\n\nsafetyreportid,serious\n1\n2,a,b\n,\n \n""\n3,5" wide\n4,"""\r\n,"\n5,\\\n6,a,\n"NA",last'
    # Deliberately corrupted files.
    yield from (
        b"",
        b"\xef\xbb\xbf",
        b'safetyreportid\n"cut ""short""',
        "safetyreportid\n1".encode("utf-16"),
    )
    yield "safetyreportid\né".encode("latin-1")


def _random_text(rng):
    if rng.random() < 0.25:
        return rng.choice([*FAILED_TEXTS, " "])
    if rng.random() < 0.3:
        return "Nothing to report."
    return "".join(
        rng.choice(PHRASES) + rng.choice([". ", ", ", "!\n\n", "?\xa0", " ", "."])
        for _ in range(4)
    )


def _generate_drafts(rng):
    for draft_id in rng.sample(range(1, 1_000), 500):
        yield {
            "draft_id": draft_id,
            "run_id": rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            "report_id": rng.choice(
                ["PERIODIC", "SNAPSHOT", "SNAPSHOT", "snapshot", "COVER", "a/b c"]
            ),
            "section_ord": rng.choice([1, 1, 1, 1, 2, 3, 0, -1, 99]),
            "section_id": rng.choice(["s1", "s2", "", "(none)"]),
            "model_name": rng.choice(["m", "M", "(none)", None]),
            "generated_at": _random_timestamp(rng),
            "stored_at": _random_timestamp(rng),
            "packet": rng.choice(PACKETS),
            "text": _random_text(rng),
        }


def _generate_calls(rng, drafts):
    for call_id in range(400):
        reply = _random_text(rng)
        call = {
            "call_id": call_id,
            "draft_id": rng.choice(
                [drafts[0]["draft_id"], rng.randrange(300), rng.randrange(300)]
            ),
            "model_name": rng.choice(["m", "(none)", None]),
            "called_at": _random_timestamp(rng),
            "logged_at": _random_timestamp(rng),
            "status_code": rng.choice([200, 200, 200, 429, 503, None]),
            "reply_text": reply
            and rng.choice(["{}", " \t{}\xa0\n", " {}　"]).format(reply),
            "error_message": rng.choice(["", " busy %s ", None]),
        }
        yield from [call] * rng.choice([1, 1, 1, 3])


def _generate_review_decisions(rng, drafts):
    week = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)
    for review_id in rng.sample(range(1_000), 500):
        draft = rng.choice([drafts[0], rng.choice(drafts), rng.choice(drafts)])
        decision = {
            "review_id": review_id,
            "draft_id": draft["draft_id"] if rng.random() < 0.9 else -1,
            "reviewer": rng.choice(["r", None]),
            "decided_at": draft["generated_at"]
            + rng.choice([-epsilon, 0 * epsilon, week - epsilon, week, week + epsilon]),
            "decision": rng.choice(
                ["approve", "approve", "reject", "defer", "Approve", None]
            ),
        }
        yield from [decision] * rng.choice([1, 1, 1, 2])


def _build_term_dictionary():
    chain = [
        (100 + level, f"Group {level}", "grouping", 101 + level if level < 20 else 1)
        for level in range(21)
    ]
    terms = [
        (1, "Skin", "organ_class", 2),
        (2, "Type 2", "organ_class", None),
        (3, " RASH ", "synonym", 4),
    ]
    terms += [
        (4, "Skin rash", "preferred", 100),
        (5, "Rash", "preferred", 2),
        (6, "Émèse", "synonym", 7),
    ]
    terms += [
        (7, "COVID-19", "synonym", 6),
        (8, "a\\b", "preferred", 999),
        (9, "💥", "preferred", None),
    ]
    terms += [
        (10, "ha ha", "preferred", 10),
        (11, "12345", "preferred", 118),
        (12, "rash with", "synonym", 1),
    ]
    return [
        dict(zip(("term_code", "term_name", "term_kind", "parent_code"), term))
        for term in terms + chain
    ]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    specs = [
        make_report_spec("PERIODIC", KNOWN_KEYS[:2], KNOWN_KEYS[:1:-1]),
        make_report_spec("SNAPSHOT", ["top_serious_reactions"]),
    ]
    specs += [
        make_report_spec("PLANTED", ["case_volume"]),
        make_report_spec("COVER"),
        make_report_spec("TREND", ["fatal_reactions", "cases_by_year"]),
    ]
    specs += [
        make_report_spec(
            "a/b c",
            [],
            ["outcomes", 'lab_24 "h" 5%', "outcomes", "Case_Volume", "", "{}\n# 1"],
        )
    ]
    products = [*PRODUCTS, "Blank", "No rows"]
    report_ids = [*[spec["report_id"] for spec in specs], "periodic", "PERIODIC "]
    windows = [
        {"product": rng.choice(products), "start_date": _day(rng), "end_date": end}
        for end in [
            *[_day(rng) for _ in range(60)],
            None,
            None,
            None,
            date(9999, 12, 31),
        ]
    ]
    drafts = list(_generate_drafts(rng))
    drafts[0] |= {"text": None, "packet": PACKETS[0]}
    tables = {
        "icsr_rows": _generate_rows(rng),
        "workbook_files": [
            {"product": products[len(file) % 7], "content": file}
            for file in _generate_workbooks(rng)
        ],
        "csv_files": [
            {"product": rng.choice(products), "content": content}
            for content in _generate_csv_files(rng)
        ],
        "report_specs": specs,
        "report_requests": [
            {"product": product, "report_id": report_id}
            for product in products
            for report_id in report_ids
        ],
        "reporting_windows": windows + windows[::7],
        "draft_sections": drafts,
        "retry_calls": list(_generate_calls(rng, drafts)),
        "review_decisions": list(_generate_review_decisions(rng, drafts)),
        "reaction_terms": _build_term_dictionary(),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
