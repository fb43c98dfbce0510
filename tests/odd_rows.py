"""Edge-case rows covering the boundaries of every rule, plus hot keys that skew their tables.

All data is synthetic, and the malformed messages and lines are intentional.
"""

from __future__ import annotations

from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reeltally.feeds import MOVIES, RATINGS, TAGS
from reeltally.sources.inputs import LINE_TABLES, MESSAGE_TABLES, STORED_TABLES
from tests.support import SCHEMAS, arrow_table, make_line_rows, records

NOON_EPOCH = 1_692_100_800
DAY_SECONDS = 86_400
HOT_MOVIE, HOT_USER = 905, 7_000
INFINITE_MOVIE = 902
UNDEFINED_MOVIE = 903
WIDE_ID = 2**40

EDGE_CASE_EPOCHS = (None, -1, 0, 1, 4_102_444_799, 4_102_444_800, NOON_EPOCH * 1000)
EDGE_CASE_TAGS = (
    "",
    " ",
    "null",
    "007",
    "Slow  Burn",
    " slow\tburn\n",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f37f",
    "o" * 5000,
)

MOVIE_ROWS = [
    (None, None, None),
    (None, "No id", "Drama"),
    (900, "", ""),
    (900, None, " Drama ||Drama| Noir"),
    (900, "", ""),
    (900, "", ""),
    (INFINITE_MOVIE, 'Comma, "quote", back\\slash\nand break ', "Drama"),
    (INFINITE_MOVIE, None, None),
    (WIDE_ID, "Wide id", "|Comedy"),
    (-5, "Negative id", "drama"),
    *((HOT_MOVIE, f"Cut {i // 2 % 7}", "Drama|Noir") for i in range(50)),
]

RATING_ROWS = [
    (None, None, None, None),
    (1, None, 3.0, NOON_EPOCH),
    (None, 900, 3.0, NOON_EPOCH),
    *(
        (1, 900, rating, NOON_EPOCH)
        for rating in (None, nan, 0.0, -0.0, -1.5, 3.25, 99.0)
    ),
    *((2, WIDE_ID, 4.0, epoch) for epoch in EDGE_CASE_EPOCHS),
    *(
        (user, INFINITE_MOVIE, inf if user == 1 else 2.0, NOON_EPOCH)
        for user in range(1, 13)
    ),
    *(
        (user, UNDEFINED_MOVIE, {1: inf, 2: -inf}.get(user, 2.0), NOON_EPOCH)
        for user in range(1, 13)
    ),
    # Movies with exactly 10 and 11 ratings, from users who rate no other movies.
    *((8_000 + user, 910, 5.0, NOON_EPOCH) for user in range(10)),
    *(
        (8_100 + user, movie, 5.0, NOON_EPOCH)
        for user in range(11)
        for movie in (911, 912)
    ),
    # Gaps of exactly and just over 30 minutes, and ratings exactly and just over one hour from a tag.
    *(
        (3, -5, 1.0, NOON_EPOCH + seconds)
        for seconds in (-3601, -3600, 0, 1800, 3600, 3601, 5402)
    ),
    *(
        (
            user % 700,
            HOT_MOVIE,
            0.5 + user % 10 / 2,
            NOON_EPOCH - user * DAY_SECONDS // 9,
        )
        for user in range(2_500)
    ),
    *(
        (HOT_USER, 1 + i % 150, 0.5 + i % 7 / 2, NOON_EPOCH - i * 1_700)
        for i in range(1_500)
    ),
    *[(4, 900, 2.5, NOON_EPOCH)] * 500,
]

TAG_ROWS = [
    (None, None, None, None),
    (1, None, "no movie", NOON_EPOCH),
    (1, 900, None, NOON_EPOCH),
    (1, 999, "unrated", NOON_EPOCH),
    (3, -5, "on time", NOON_EPOCH),
    (4, 900, "among copies", NOON_EPOCH),
    (1, INFINITE_MOVIE, "endless", NOON_EPOCH),
    (1, UNDEFINED_MOVIE, "undefined", NOON_EPOCH),
    *(
        (None, movie, tag, NOON_EPOCH)
        for movie in (900, 910, 911)
        for tag in EDGE_CASE_TAGS
    ),
    *((2, WIDE_ID, "timeless", epoch) for epoch in EDGE_CASE_EPOCHS),
    *(
        (i, HOT_MOVIE, f"word {i % 200}", NOON_EPOCH - i * DAY_SECONDS // 3)
        for i in range(600)
    ),
    *(
        (HOT_USER, movie, tag, NOON_EPOCH)
        for movie in range(1, 100)
        for tag in ("seen", "")
    ),
    *[(5, 911, "spam", NOON_EPOCH)] * 300,
]

MALFORMED_VALUES = [
    None,
    b"",
    b"{}",
    b"[]",
    b"null",
    b"ping",
    b"\x00\xff\xfe",
    b'{"userId": "1", "movieId": "900", "rating": "4", "tag": "cut',
    b'[{"userId": "1", "movieId": "900", "rating": "4", "tag": "listed"}]',
    b'{"userid": "1", "movieid": "900", "rating": "4", "tag": "lower case"}',
    b'{"userId": 1, "movieId": 900, "rating": 4.5, "tag": 12, "title": 1984, "timestamp": 1692100800}',
    b'{"extra": {"movieId": "1"}, "tag": "", "rating": "4e0d", "movieId": " +0900.7 ", "userId": "1e3"}',
    b'{"userId": "1", "movieId": "900", "rating": "3,5", "tag": null}',
    b'{"userId": "1", "movieId": "9223372036854775808", "rating": "4", "tag": "too large"}',
]

EDGE_CASE_LINES = [
    "",
    "900",
    "1,900",
    ",,,",
    "1,900,,",
    '"1","900","4.5","1692100800"',
    "1,900,4,1692100800,surplus",
    '1,900,"a, ""b""\\\nc",1692100800',
    " 1 , 0900 ,Infinity,soon",
    "userId,movieId,rating,timestamp",
    *["1,905,2.5,1692100800"] * 300,
]


def with_edge_case_rows(sample_dir: Path, parts: int) -> list[dict[str, pa.Table]]:
    """Append the edge-case rows to the sample tables, then shuffle each table and split it into `parts` parts."""
    rows_by_table = {}
    for feed, rows in ((MOVIES, MOVIE_ROWS), (RATINGS, RATING_ROWS), (TAGS, TAG_ROWS)):
        rows_by_table[STORED_TABLES[feed]] = rows
        rows_by_table[MESSAGE_TABLES[feed]] = records(feed, rows, 2**50) + records(
            feed, MALFORMED_VALUES, 2**60, partition=7
        )
        rows_by_table[LINE_TABLES[feed]] = make_line_rows(
            feed, "odd.csv", EDGE_CASE_LINES
        ) + make_line_rows(feed, "header only.csv", [])

    rng = np.random.default_rng(0)
    splits: list[dict[str, pa.Table]] = [{} for _ in range(parts)]
    for name, rows in rows_by_table.items():
        edge_cases = arrow_table(SCHEMAS[name], rows)
        table = pa.concat_tables(
            [
                pq.read_table(sample_dir / f"{name}.parquet").cast(edge_cases.schema),
                edge_cases,
            ]
        )
        for split, indices in zip(
            splits, np.array_split(rng.permutation(len(table)), parts), strict=True
        ):
            split[name] = table.take(indices)
    return splits
