"""Test data. All reviews, IDs and malformed lines in this module are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SHOP_STOPWORDS = ("the", "and", "is")
SHOP_REVIEWS = [
    (1, "Audio", "The bass is loud, LOUD and great!"),
    (2, "Audio", "great bass; 2 cables"),
    (3, "Audio", "loud x"),
    (4, "Books", "Great plot and the ending"),
    (5, "Books", "plot-twist"),
    (6, "Books", "slow plot"),
    (7, "Garden", "loud hose, slow"),
    (8, "Garden", "123 ..."),
]
SHOP_TOP_4_REPORT = [
    "Audio bass:4.444444 cables:1.904762 great:1.742222 loud:1.742222",
    "Books plot:8.000000 ending:1.904762 twist:1.904762 slow:0.177778",
    "Garden hose:3.428571 slow:0.888889 loud:0.177778",
    "bass cables ending great hose loud loud plot slow slow twist",
]

# Raw lines with their expected status, category and text. Most are deliberately invalid.
DIRTY_LINES = [
    ('{"category":"A","reviewText":"fine hose","extra":[1,2]}', "ok", "A", "fine hose"),
    ('{"category":"A","reviewText":" "}', "ok", "A", " "),
    (' \t{"reviewText": "caf\\u00e9\\n", "category": " A"}\t ', "ok", " A", "café\n"),
    ('{"category":7,"reviewText":"hose"}', "ok", "7", "hose"),
    ('{"category":0,"reviewText":"5"}', "ok", "0", "5"),
    ('{"category":4.0,"reviewText":"null"}', "ok", "4.0", "null"),
    ('{"category":false,"reviewText":"hose"}', "ok", "false", "hose"),
    (
        '{"category":{"z": [1], "a": "y"},"reviewText":"hose"}',
        "ok",
        '{"z":[1],"a":"y"}',
        "hose",
    ),
    ('{"category":"A","category":"B","reviewText":"hose"}', "ok", "B", "hose"),
    ('{"category":"A","reviewText":5,"reviewText":"hose"}', "ok", "A", "hose"),
    ('{"category":"A","reviewText":"hose","x":NaN,"y":-Infinity}', "ok", "A", "hose"),
    ('{"category":"A","reviewText":"INF \\" +Infinity"}', "ok", "A", 'INF " +Infinity'),
    ('{"category":"A","reviewText":""}', "empty", "A", ""),
    ('{"category":"","reviewText":"hose"}', "empty", "", "hose"),
    *(
        (line, "missing", None, None)
        for line in (
            "{}",
            '{"category":"A"}',
            '{"reviewText":5}',
            '{"category":"A","reviewText":null}',
            '{"category":null,"reviewText":"hose"}',
            '{"category":"A","category":null,"reviewText":"hose"}',
            '{"category":"A","reviewText":"hose","reviewText":null}',
            '{"Category":"A","reviewText":"hose"}',
            '{"about":{"category":"A"},"reviewText":"hose"}',
        )
    ),
    *(
        (line, "malformed", None, None)
        for line in (
            "",
            "  ",
            "null",
            "42",
            '"hose"',
            '{"category":"A"',
            '{"category":"A","reviewText":5}',
            '{"category":"A","reviewText":NaN}',
            '{"category":"","reviewText":["hose"]}',
            '[{"category":"A","reviewText":"hose"}]',
            "{'category':'A','reviewText':'hose'}",
            '{"category":"A","reviewText":"hose"} junk',
            '{"category":"A","reviewText":"hose"},',
            '{"category":"A","reviewText":"hose"}]',
            '{"category":"A","reviewText":"hose"}]}',
            '{"category":"A","reviewText":"hose"},{"category":"B"}]}',
            '{"category":"A","reviewText":"hose"}{"category":"B","reviewText":"hose"}',
            '{"category":"A","reviewText":"raw\ttab"}',
            '{"category":"A","reviewText":"hose","note":"raw\ttab"}',
            '{"category":"A","reviewText":"hose","note":"\\q"}',
            '{"category":"A","reviewText":"hose\\q}',
            '{"category":"A","reviewText":"hose","n":007}',
        )
    ),
]

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
SCHEMAS = {
    "reviews": {
        "review_id": _LONG,
        "product_id": _TEXT,
        "reviewer_id": _TEXT,
        "category": _TEXT,
        "rating": _INT,
        "helpful_votes": _INT,
        "summary": _TEXT,
        "review_text": _TEXT,
        "reviewed_at": _TIME,
        "arrived_at": _TIME,
    },
    "review_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "arrived_at": _TIME,
        "raw_line": _TEXT,
    },
    "review_edits": {
        "edit_id": _LONG,
        "review_id": _LONG,
        "edit_kind": _TEXT,
        "category": _TEXT,
        "review_text": _TEXT,
        "edited_at": _TIME,
        "arrived_at": _TIME,
    },
    "stopword_lines": {"line_no": _LONG, "raw_line": _TEXT},
    "category_departments": {"category": _TEXT, "department": _TEXT},
    "documents": {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT, "source": _TEXT},
    "labels": {"doc_id": _LONG, "toxic": _INT},
}

_WORDS = ["".join(letters) for letters in product("bdfgkm", "aeiou", "lnrstvz")]
_CATEGORIES = ["Audio", "Books", "Café & Thé", "Toys/Games"]
_EDGE_CASE_CATEGORIES = [None, "", " ", "*", "audio", "Audio ", "😀", "ｚ", "it's"]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 ...",
    "the AND The",
    "x",
    "bal " * 300,
    "b" * 1500,
    "one\ntwo\r\nthree\x1ffour\x85five\xa0six\N{ZERO WIDTH SPACE}seven",
    "up\\down <b>x^y|z don't mp3player ab٣cd",
    "Größe ÉTÉ e\N{COMBINING ACUTE ACCENT} ПРИВЕТ 😀😀 ｚｚ 😀",
]
_STOPWORD_LINES = [
    "the",
    " AND\t\r",
    "",
    "\xa0is",
    "the",
    "x",
    "don't",
    "${a}\\",
    "ÉTÉ",
    "unused",
]


def _random_text(rng: random.Random, category: str | None) -> str | None:
    """Return random words biased towards the category's vocabulary, or an edge-case text."""
    if rng.random() < 0.2:
        return rng.choice(_EDGE_CASE_TEXTS)
    start = 40 * _CATEGORIES.index(category) if category in _CATEGORIES else 0
    words = rng.choices(_WORDS[start : start + 12], k=4) + rng.choices(
        _WORDS, k=rng.randrange(12)
    )
    return rng.choice([" ", ", ", " the "]).join(words).capitalize()


def _random_category(rng: random.Random) -> str | None:
    return rng.choice(_EDGE_CASE_CATEGORIES if rng.random() < 0.25 else _CATEGORIES)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp from a few months with gaps between them, including a full year."""
    year, month = rng.choice(
        [(2020, 12), (2021, 1), (2021, 2), (2021, 11), (2021, 12), (2023, 1)]
    )
    return datetime(year, month, rng.choice([1, 28]), rng.choice([0, 23]))


def _generate_reviews(rng: random.Random) -> list[tuple]:
    rows = []
    for review_id in range(-20, 180):
        category = _random_category(rng)
        reviewed_at = _random_timestamp(rng)
        rows.append(
            (
                review_id,
                rng.choice([None, "", "P1", "P1", "P2", f"P{review_id}"]),
                rng.choice([None, "", "U1", f"U{review_id}"]),
                category,
                rng.choice([None, 0, 1, 2, 3, 4, 5]),
                rng.choice([None, 0, 0, 1, 7]),
                rng.choice([None, "", "Fine"]),
                _random_text(rng, category),
                None if rng.random() < 0.1 else reviewed_at,
                reviewed_at + timedelta(days=rng.choice([-2, 0, 0, 0, 45])),
            )
        )
    late_arrival = datetime(2023, 3, 31)
    rows.append(
        (
            500,
            "P9",
            "U9",
            "Termless",
            5,
            0,
            "",
            "1 2 3",
            datetime(2021, 2, 2),
            late_arrival,
        )
    )
    rows.append(
        (
            501,
            "P9",
            "U9",
            "Books",
            4,
            0,
            "",
            "mul mun",
            datetime(2021, 1, 2),
            late_arrival,
        )
    )
    # Duplicate a few reviews once, and add a hot key that makes up a third of the table.
    return rows + rng.sample(rows, 10) + [rows[-1]] * 100


def _generate_lines(rng: random.Random) -> list[tuple]:
    json_lines = []
    for _ in range(90):
        category = _random_category(rng)
        record = {"category": category, "reviewText": _random_text(rng, category)}
        extra_fields = {
            "rating": rng.choice([None, "", 0, 1, 5]),
            "summary": _random_text(rng, category),
        }
        json_lines.append(
            json.dumps({**record, **extra_fields}, ensure_ascii=rng.random() < 0.5)
        )
    lines = json_lines + json_lines[:5] + [line for line, *_ in DIRTY_LINES]
    rng.shuffle(lines)
    line_ids = rng.sample(range(-500, 500), len(lines))
    file_names = ["a.jsonl", "A.jsonl", "", "x/y z.jsonl"]
    rows = [
        (i, rng.choice(file_names), _random_timestamp(rng), line)
        for i, line in zip(line_ids, lines)
    ]
    return [*rows, (900, "clean.jsonl", _random_timestamp(rng), DIRTY_LINES[0][0])]


def _generate_edits(rng: random.Random) -> list[tuple]:
    rows = []
    for edit_id in range(120):
        category = _random_category(rng)
        rows.append(
            (
                edit_id,
                rng.choice([501, rng.randrange(-25, 10), rng.randrange(170, 190)]),
                rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE", None]),
                category,
                _random_text(rng, category),
                rng.choice([None, datetime(2023, 1, 1), _random_timestamp(rng)]),
                _random_timestamp(rng),
            )
        )
    return rows + rng.sample(rows, 10)


def edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows by table with nulls, duplicates, similar labels, negative IDs and unusual text."""
    rng = random.Random(7)
    languages = [_random_category(rng) for _ in range(60)]
    return {
        "reviews": _generate_reviews(rng),
        "review_lines": _generate_lines(rng),
        "review_edits": _generate_edits(rng),
        "stopword_lines": list(enumerate(_STOPWORD_LINES)),
        "category_departments": [
            ("Audio", "Media"),
            ("Books", "Media"),
            ("Toys/Games", "Play"),
            ("Termless", "Quiet"),
            ("*", None),
            (" ", ""),
            ("Unused", "Attic"),
        ],
        "documents": [
            (i, _random_text(rng, lang), lang, _random_category(rng))
            for i, lang in enumerate(languages)
        ],
        "labels": [(doc_id, rng.choice([None, 0, 0, 1])) for doc_id in range(10, 70)],
    }


def write_warehouse(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet, empty if not in `rows_by_table`, and return the directory."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
