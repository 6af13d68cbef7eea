"""Generators for small input tables made up mostly of edge cases.

All names and files, including the deliberately corrupted ones, are synthetic test data.
"""

import calendar
import csv
import random
from datetime import UTC, date, datetime, timedelta

from tests import files

BUYERS = [
    "Höfn",
    "Höfn",
    "Höfn",
    "höfn",
    "H\ufffdfn",
    "H?fn",
    "Háfn",
    " Skóli ",
    "",
    "Lón",
    None,
]
VENDORS = [
    '"Net" hf.',
    "a,b;c|d\te",
    "c\\o\r\nJÓN\n",
    "#1\r",
    "🐟",
    "\uffee",
    "?",
    "Höfn",
    "",
    None,
]
CATEGORIES = ["Leiga", "Leiga", "(empty)", "Þrif", "?rif", "Lo\u0301n", None]
INVOICES = ["007", "7", "7E2", "", None]
DATE_TEXTS = [
    "2024-02-29",
    " 01.03.2024 ",
    "2024-03-02T23:45:10",
    "2023-02-29",
    "3/1/2024",
    "",
]
AMOUNT_TEXTS = [
    "12",
    " -0.25 ",
    "1e3",
    "+.5",
    "5.",
    "007",
    "1,5",
    "12d",
    "1e999",
    "NaN",
    "-0",
    "",
]
WINDOW_LABELS = ["20240131_20240131", "20240201_20240229", "20240301_20240305"]
FIXED_TIMESTAMP = datetime(2024, 4, 1, 12, tzinfo=UTC)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ledger_lines = _generate_ledger_lines(rng)

    def generate_views(count: int, **choices: list) -> list[dict]:
        random_views = (
            {name: rng.choice(options) for name, options in choices.items()}
            for _ in range(count)
        )
        return [
            {"view_id": view_id} | view
            for view_id, view in enumerate([{}, {}, *random_views], -1)
        ]

    years = [None, None, None, 2021, 2024, 2011, -5, 2**31 - 1]
    pagination = {
        "page": [None, None, -1, 0, 1, 2, 3, 2**31 - 1],
        "page_size": [None, -3, 1, 7, 26, 2**31 - 1],
    }
    dims = ["buyer", "vendor", "category", "invoice_no", "Buyer", None]
    dim_values = BUYERS + VENDORS + CATEGORIES + ["nobody"]
    return {
        "ledger_lines": ledger_lines,
        "provider_lines": _generate_provider_lines(rng, ledger_lines),
        "load_requests": _generate_load_requests(rng),
        "raw_files": _generate_raw_files(rng),
        "export_responses": _generate_responses(rng),
        "name_fixes": [
            {"bad_name": bad_name, "good_name": good_name}
            for bad_name, good_name in [
                ("H?fn", "höfn"),
                ("höfn", "Höfn"),
                ("", "blank"),
                ("Leiga", "Leiga"),
                ("🐟", "x"),
                ("x", "y"),
                ("y", "x"),
                *((f"step {n}", f"step {n + 1}") for n in range(9)),
            ]
        ],
        "explorer_views": generate_views(
            30,
            year=years,
            buyer=BUYERS + [None] * 12,
            vendor=VENDORS + [None] * 16,
            category=CATEGORIES + [None] * 8,
            **pagination,
        ),
        "drilldown_views": generate_views(
            40,
            parent_dim=dims,
            parent_value=dim_values,
            child_dim=dims,
            child_value=dim_values + INVOICES + [None] * 50,
            year=years,
            **pagination,
        ),
        "anomaly_views": generate_views(
            30,
            year=years + [None] * 5,
            direction=[None, None, "increase", "decrease", "flat"],
            dim=dims,
            dim_value=dim_values + [None] * 30,
            sort_by=["year", "direction", "prior_real", "yoy_real_pct", "score", None],
            sort_desc=[True, False, None],
            **pagination,
        ),
        "report_views": generate_views(
            25,
            mode=["by_buyer", "by_category", "by_category", "BY_CATEGORY", None],
            buyer=BUYERS + ["nobody", None, None],
            category=CATEGORIES + ["nobody", None],
            year=years,
        ),
    }


def _generate_ledger_lines(rng: random.Random) -> list[dict]:
    lines = []
    for _ in range(1500):
        year = rng.choice([2017, 2018, 2019, 2021, 2022, 2023, 2024, 2025])
        day = date(year, rng.choice([2, 3, 8, 11]), rng.choice([1, 10, 28]))
        month_end = calendar.monthrange(year, day.month)[1]
        start_day, end_day = rng.choice([(1, month_end), (1, 10), (10, month_end)])
        amounts = [
            None,
            0.0,
            -0.25,
            2.5,
            7.0,
            -7.0,
            9e7,
            -3e7,
            *range(5_000_000, 5_000_020),
        ]
        line = {
            "paid_on": rng.choice([day] * 12 + [None, day - timedelta(days=20)]),
            "buyer": rng.choice(BUYERS),
            "vendor": rng.choice(VENDORS),
            "category": rng.choice(CATEGORIES),
            "invoice_no": rng.choice(INVOICES),
            "amount": rng.choice(amounts),
            "chunk_from": day.replace(day=start_day),
            "chunk_to": day.replace(day=end_day),
        }
        lines += [line] * rng.choice([1] * 20 + [2, 3])
    return lines + [lines[0]] * 700


def _generate_provider_lines(
    rng: random.Random, ledger_lines: list[dict]
) -> list[dict]:
    lines = []
    for ledger_line in ledger_lines[:900]:
        booked_on = ledger_line["chunk_from"]
        if booked_on.year < 2024 or (booked_on.year, booked_on.month) == (2024, 8):
            days = [
                "2016-12-31",
                "2024-01-31",
                "2024-09-15",
                "2026-01-28",
                "2026-01-29",
            ]
            booked_on = date.fromisoformat(rng.choice(days))
        delay = timedelta(hours=rng.choice([0, 23, 24, 36, 2000]))
        lines.append(
            ledger_line
            | {
                "published_at": datetime(*booked_on.timetuple()[:3], tzinfo=UTC)
                + delay,
                "booked_on": booked_on,
                **{
                    name: rng.choice([1, 2, None])
                    for name in ("org_id", "vendor_id", "type_id")
                },
                "paid_text": rng.choice(
                    [str(ledger_line["paid_on"])] * 20 + DATE_TEXTS + [None]
                ),
                "amount_text": rng.choice(
                    [str(ledger_line["amount"])] * 30 + AMOUNT_TEXTS + [None]
                ),
            }
        )
    return lines


def _generate_load_requests(rng: random.Random) -> list[dict]:
    edge_case_dates = [
        None,
        "2024-02-30",
        "2024-2-1",
        " 2024-02-01",
        "01.02.2024",
        "2024-02-29",
        "2025-03-10",
    ]
    return [
        {
            "load_id": load_id,
            "date_from": rng.choice(
                ["2024-01-31", "2024-02-01", "2024-03-01"] * 8 + edge_case_dates
            ),
            "date_to": rng.choice(["2024-03-05"] * 20 + edge_case_dates),
            **{
                name: rng.choice([1, 3, None, None])
                for name in ("org_id", "vendor_id", "type_id")
            },
            "force_download": rng.choice([True, False, None, None]),
            "exact_day": rng.choice([True, False, None]),
        }
        for load_id in range(90)
    ]


def _generate_export(rng: random.Random, suffix: str) -> bytes:
    transform_header = rng.choice(
        [
            str,
            " {} ".format,
            lambda name: name.encode().decode("latin-1"),
            lambda name: name.encode("ascii", "replace").decode(),
        ]
    )
    values = [DATE_TEXTS, BUYERS, VENDORS, CATEGORIES, INVOICES, AMOUNT_TEXTS]
    columns = [
        *zip(map(transform_header, files.HEADER), values),
        ("Röð", ["1", " -2", ""]),
        ("a;b", ["1.5"]),
    ]
    rng.shuffle(columns)
    columns = columns[: rng.choice([7, 8, 8])]
    rows = [[name for name, _ in columns]]
    rows += [
        [rng.choice(options) for _, options in columns]
        for _ in range(rng.choice([0, 1, 2, 5]))
    ]

    if suffix.lower() == "xlsx":
        numeric_cells = {
            "12": 12,
            "1e3": 0.125,
            "7": 7.0,
            "2024-02-29": 45351.99,
            "3/1/2024": 1e12,
        }
        sheet = [
            [],
            [""],
            *([numeric_cells.get(value, value) for value in row] for row in rows),
            [],
        ]
        content = files.workbook(
            [["notes"]],
            sheet,
            active=1,
            from_1904=rng.random() < 0.5,
            shared=rng.random() < 0.5,
        )
    elif suffix.lower() == "json":
        rows = [
            [{"12": 12, "1e3": 1.5e-7}.get(value, value) for value in row]
            for row in rows
        ]
        indented = files.json_array(rows, indent="\t", ensure_ascii=False)
        content = rng.choice(
            [files.json_array(rows), files.json_lines(rows), b"\n " + indented]
        )
    else:
        rows += rng.sample(
            [[], [""], ["short"], [*rows[-1], "long"], rows[-1]], rng.randrange(3)
        )
        content = files.delimited(
            rows,
            "\t" if suffix.lower() == "tsv" else rng.choice(",;\t|"),
            rng.choice(
                ["utf-8", "utf-8-sig", "utf-16", "utf-16-be", "utf-16-le", "latin-1"]
            ),
            rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
    truncated = content[: rng.randrange(len(content) + 1)]
    return rng.choice(
        [content] * 16 + [truncated] * 3 + [b"", b"\0\0\0", b" \n<!DocType html>\n<p>"]
    )


def _generate_raw_files(rng: random.Random) -> list[dict]:
    suffixes = [
        "csv",
        "tsv",
        "json",
        "xlsx",
        "CSV",
        "TSV",
        "XLSX",
        "txt",
        "dat",
        "download",
    ]
    file_names = [
        f"payments_{label}.{suffix}" for label in WINDOW_LABELS for suffix in suffixes
    ]
    load_files = [
        (load_id, name)
        for load_id in range(95)
        for name in rng.sample(file_names, 4)
        + rng.choice([[], ["export.xlsx"], ["json"]])
    ]
    return [
        {
            "file_id": file_id,
            "load_id": load_id,
            "file_name": name,
            "modified_at": FIXED_TIMESTAMP,
            "content": _generate_export(rng, name.partition(".")[2]),
        }
        for file_id, (load_id, name) in enumerate(load_files)
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    responses = []
    for response_id in range(450):
        suffix = rng.choice(["csv", "csv", "tsv", "json", "xlsx"])
        body = _generate_export(rng, suffix)
        member = rng.choice([f"../út/a.{suffix}"] * 5 + ["a.download"])
        zip_bytes = files.archive({member: body, "b.csv": "x"})
        responses.append(
            {
                "response_id": response_id,
                "load_id": rng.randrange(92),
                "window_label": rng.choice(
                    WINDOW_LABELS * 10 + ["fallback", "20241399_20241399"]
                ),
                "fetched_at": FIXED_TIMESTAMP + timedelta(hours=rng.randrange(3)),
                "http_status": rng.choice([200] * 14 + [399, 400, None]),
                "content_type": rng.choice(
                    [None, "text/csv"] * 8 + ["x/ZIP", "x/Json"]
                ),
                "content": rng.choice(
                    [body] * 12
                    + [zip_bytes] * 4
                    + [zip_bytes[:-30], files.archive({}), None]
                ),
            }
        )
    return responses
