"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed API responses and the language model replies.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from paycohort.schema import SOURCE_COLUMNS, TRACKED_NATURES

_SPECIALTY_PATHS = [
    "Doctors|Family",
    "Doctors|Heart",
    " Doctors\xa0|Heart\t",
    "Nurses|Family",
    "Nurses|",
]
_MANUFACTURER_SPELLINGS = [
    "Acme",
    "ACME ",
    "\tacme\xa0",
    "Ac me",
    "Bêta",
    "BÊTA",
    "Straße",
    "STRASSE",
    "\x1fC",
]
_EDGE_CASE_AMOUNTS = [
    "10",
    "1e1",
    " 10.0 ",
    "-0.00",
    "0",
    ".5",
    "+5.",
    "1250e-2",
    "0.001",
    "-1",
]
_BAD_AMOUNTS = [
    "12d",
    "$5",
    "1,5",
    "NaN",
    "inf",
    "1e999",
    "0x10",
    "1_0",
    "١٢",
    "",
    None,
]
_BAD_YEARS = ["2022.5", "FY22", "1e30", "", None]
_DATES = [
    "01/15/2022",
    "1/15/2022",
    "2022-01-15",
    "08/31/2022",
    "02/28/2023",
    "03/01/2023",
    "2024-02-29",
    "12/31/2021",
]
_BAD_DATES = [
    "02/29/2023",
    "13/01/2022",
    "2022-1-15",
    " 01/15/2022",
    "01/15/22",
    "01/01/0000",
    "2022",
    "",
    None,
]

# Candidate values for each of the nine source columns.
_COLUMN_CHOICES = (
    [None, "", " ", "nan", " 7", *["7"] * 12, *map(str, range(8, 40))],
    ["Doctor", "Hospital", None],
    ["WV", "WV", "WV", "wv", "CA", "", None],
    [*_SPECIALTY_PATHS, "|", "", "nan", "Unknown", None],
    [*_MANUFACTURER_SPELLINGS, *"DEFGHI", "", " ", None],
    [
        "10.00",
        "-10.00",
        "0.10",
        "0.20",
        "-0.30",
        "900.01",
        *_EDGE_CASE_AMOUNTS,
        *_BAD_AMOUNTS,
    ],
    [
        *TRACKED_NATURES.values(),
        "Food and Beverage",
        "food and beverage",
        "Gift",
        "Gift ",
        "Grant",
        "",
        None,
    ],
    [
        *["2022"] * 8,
        "2022.0",
        " 2022",
        "2.022e3",
        "2023",
        "2023",
        "2023.0",
        "2024",
        "2026",
        *_BAD_YEARS,
    ],
    [*_DATES, "pending", *_BAD_DATES],
)

REPLIES = [
    "```sql\nSELECT 1\n```\nVoici.",
    "```SQL\r\nselect a\r\n\r\nmore",
    "Voici : select a from t; merci",
    "SELECT a\nFROM t\n\xa0\t\nExplication",
    "DROP TABLE payments",
    "SELECT raindrop FROM t",
    "SELECT 1 AS last_update",
    "selection",
    "présélect _select 2select éselect (Select b)",
    "\xa0` SELECT 'a;b' `\n",
    "SELECT * FROM PRAGMA_info",
    " \n",
    "",
    None,
]

_START = datetime(2022, 10, 1, 23, 30)


def generate_payment(rng: random.Random) -> tuple:
    return tuple(rng.choice(values) for values in _COLUMN_CHOICES)


def generate_payments(rng: random.Random, size: int = 500) -> list[tuple]:
    """Generate random payments, plus exact duplicates and near-duplicates with one column resampled."""
    rows = [generate_payment(rng) for _ in range(size)]
    for row in rng.choices(rows, k=size // 2):
        col_index = rng.choice([4, 5, 7, 8])
        rows.append(
            (
                *row[:col_index],
                rng.choice(_COLUMN_CHOICES[col_index]),
                *row[col_index + 1 :],
            )
        )
    return _add_duplicates(rng, rows)


def api_pages(rng: random.Random) -> list[tuple]:
    pages = []
    for download in range(40):
        year = rng.choice([2022, 2022, 2023, 2024])
        record_count = rng.randrange(14)
        records = [
            dict(zip(SOURCE_COLUMNS, row, strict=True))
            for row in generate_payments(rng, 12)
        ]
        for offset in rng.choices(range(12), k=35):
            results = [
                dict(rng.sample(sorted(record.items(), key=str), 8), extra="x")
                for record in records[offset:]
            ]
            response = {
                "count": rng.choice(
                    [record_count] * 8 + [str(record_count), 2.5, None]
                ),
                "results": results[: rng.choice([0, 1, 2, 2, 3, 3])],
            }
            body = json.dumps(response)
            bad_bodies = [
                None,
                body[:-1],
                body + "}",
                f"[{body}]",
                "<html>",
                '{"results": {}}',
                '{"message": "slow down"}',
            ]
            state = "WV" if download % 2 else "CA"
            body = rng.choice([body] * 25 + bad_bodies)
            pages.append((len(pages), download // 2, year, state, offset, _START, body))
    return pages


def api_records(rng: random.Random) -> list[tuple]:
    """Generate records for the downloads in `api_pages` and a few others.

    Covers downloads with no records, fewer records than were logged, and multiple pages.
    """
    downloads = [
        (n, year, state)
        for n in range(21)
        for year in (2022, 2023, 2024)
        for state in ("WV", "CA")
    ]
    record_downloads = [
        download
        for download in downloads
        for _ in range(rng.choice([0, 2, 9, 9, 13, 13, 13, 520]))
    ]
    ids = rng.sample(range(10 * len(record_downloads)), len(record_downloads))
    return [
        (record_id, *download, *generate_payment(rng))
        for record_id, download in zip(ids, record_downloads, strict=True)
    ]


def payment_feed(rng: random.Random, size: int = 500) -> list[tuple]:
    changes = []
    for change_id in rng.sample(range(size), size):
        change_type = rng.choice(["NEW", "CHANGED", "CHANGED", "DELETED", "deleted"])
        published_at = _START + timedelta(days=rng.randrange(4))
        received_at = _START + timedelta(days=rng.randrange(-100, 600))
        payload = (None,) * 9 if change_type == "DELETED" else generate_payment(rng)
        record_id = rng.choice([0, rng.randrange(200), rng.randrange(200)])
        changes.append(
            (change_id, record_id, change_type, published_at, received_at, *payload)
        )
    return _add_duplicates(rng, changes)


def model_scores(rng: random.Random) -> list[tuple]:
    probabilities = [0.0, 0.1, 0.3, 0.5, 0.5, 0.7, 1.0, None, float("nan"), -1.0, 73.0]
    scores = [
        (
            score_id,
            rng.choice("ab"),
            rng.choice(_COLUMN_CHOICES[0]),
            rng.choice(probabilities),
            _START + timedelta(rng.randrange(2)),
        )
        for score_id in range(300)
    ]
    return _add_duplicates(
        rng,
        [
            *scores,
            (300, "one case", "7", 0.2, _START),
            (301, "no case", "nobody", 0.2, _START),
        ],
    )


def model_replies(rng: random.Random) -> list[tuple]:
    replies = [
        (
            reply_id,
            rng.choice(["small", "large", None]),
            _START + timedelta(hours=rng.randrange(40)),
            text,
        )
        for reply_id, text in enumerate(REPLIES * 3)
    ]
    return _add_duplicates(rng, replies)


def forest_trees(
    rng: random.Random, n_trees: int = 6, max_depth: int = 5
) -> list[tuple]:
    """Generate random trees, including a single-leaf tree. Few features are used so they repeat along a path."""
    thresholds = {
        "num__n_payments": [5.0, 8.0, 11.5],
        "num__median_amount": [0.0, 0.75, 7.3],
        "num__share_food": [0.0, 0.21],
        "cat__specialty_Doctors": [0.5],
        "cat__specialty_": [0.5],
    }

    def build_subtree(nodes: list, remaining_depth: int) -> tuple[int, float, float]:
        node_id = len(nodes)
        nodes.append(None)
        if remaining_depth == 0 or (node_id and rng.random() < 0.2):
            nodes[node_id] = (
                None,
                None,
                None,
                None,
                rng.choice([0.0, 1.5, 7.0]),
                rng.uniform(0.5, 9),
            )
        else:
            feature = rng.choice(list(thresholds))
            (left, *left_stats), (right, *right_stats) = build_subtree(
                nodes, remaining_depth - 1
            ), build_subtree(nodes, remaining_depth - 1)
            nodes[node_id] = (
                feature,
                rng.choice(thresholds[feature]),
                left,
                right,
                left_stats[0] + right_stats[0],
                left_stats[1] + right_stats[1],
            )
        return node_id, *nodes[node_id][4:]

    trees = [(tree_id, []) for tree_id in range(n_trees)]
    for tree_id, nodes in trees:
        build_subtree(nodes, max_depth if tree_id else 0)
    return trees


def generate_all_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "payments_raw": generate_payments(rng),
        "api_pages": api_pages(rng),
        "payment_feed": payment_feed(rng),
        "model_scores": model_scores(rng),
        "model_replies": model_replies(rng),
        "forest_trees": forest_trees(rng),
        "api_records": api_records(rng),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows
