"""Small input tables covering edge cases. All data, including the deliberately malformed text, is synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LOG_FIELDS = [
    ("user_id", pa.int64()),
    ("game", pa.string()),
    ("action", pa.string()),
    ("value", pa.float64()),
]
_FEATURES_FIELD = ("features", pa.list_(pa.float32()))
ARROW_SCHEMAS = {
    "interactions": pa.schema(_LOG_FIELDS),
    "log_lines": pa.schema(
        [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
    ),
    "interaction_feed": pa.schema(
        [
            ("record_id", pa.int64()),
            ("batch_no", pa.int32()),
            ("logged_at", pa.timestamp("us", "UTC")),
            *_LOG_FIELDS,
        ]
    ),
    "model_runs": pa.schema(
        {
            "run_id": "string",
            "experiment": "string",
            "factor_rank": "int32",
            "reg_param": "double",
            "rmse": "double",
        }
    ),
    "user_factors": pa.schema(
        [("run_id", pa.string()), ("user_id", pa.int64()), _FEATURES_FIELD]
    ),
    "game_factors": pa.schema(
        [("run_id", pa.string()), ("game", pa.string()), _FEATURES_FIELD]
    ),
}

EDGE_CASE_TITLES = [
    "",
    " ",
    "null",
    "10",
    "9",
    'Say "When", Again',
    "Back\\slash\\",
    "Caf\u00e9 Run",
    "Cafe\u0301 run",
    " CAF\u00c9\u00a0\tRUN ",
    "\uff5e Wave",
    "\U0001f3b2 Dice",
    "Line\u2028Separator",
    "error " * 900,
]
GAMES = [f"Game {number}" for number in range(12)] + EDGE_CASE_TITLES
USERS = [*range(1, 36), 0, -7, 100, 2**31, 2**63 - 1]

MALFORMED_LINES = [
    "",
    " ",
    ",,,",
    '"","","",""',
    "user_id,game,action,value",
    "1,Game 1,play",
    "1,Game 1,play,1,",
    "1;Game 1;play;1",
    '1,"Game 1,play,1',
    '1,Game "1",play,1',
    '1,"Game" 1,play,1',
    '1,"Game 1"",play,1',
    '1, "Game 1",play,1',
    '"007","Game 1","play","-0.5"',
    '1,"""",play,1',
    " 1,Game 1,play,1",
    "-1,Game 1,play,1",
    "\u0661,Game 1,play,1",
    "1234567890123456789,Game 1,play,1",
    "\ufeff1,Game 1,play,1",
    "1,Game 1,play,1.",
    "1,Game 1,play,1e3",
    "1,Game 1,play,1\u2028",
    '1,Game 1,play,"3,5"',
    '1,"' + '""x' * 20_000 + '",play,1',
]
TYPE_INFERENCE_FILES = {
    "header.csv": ["USER_id,Game,ACTION,value", "1,2,3,4"],
    "_a+b %41=c.csv": ["2147483647,-2147483648,2147483648,", "1,1,1,"],
    "007": ["9223372036854775807,9223372036854775808,1.0,-0"],
    "marked.csv": ["\ufeff5,Game 1,play,1", "6,Game 1,play,1"],
    "blank.csv": ["", ""],
}


def build() -> dict[str, list[tuple]]:
    """Generate rows for all six tables. Hours are multiples of 1/8, so floating-point sums are exact in any order."""
    rng = random.Random(7)
    log = [_generate_log_row(rng, USERS, GAMES) for _ in range(900)] + [
        (1, "Game 0", "purchase", 1.0)
    ] * 300
    log += [
        (50, "Refunded", "refund", 1.0),
        (51, "Game 0", "play", 2.0),
        (51, "Game 0", "play", -2.0),
    ]
    log += [
        (user, f"Game {game}", "play", 1.0)
        for user in (60, 61, 62)
        for game in range(5)
    ]
    log += [(70, game, "purchase", 1.0) for game in GAMES[2:]]
    return {
        "interactions": log,
        "log_lines": _generate_log_lines(rng, log[:900]),
        "interaction_feed": _generate_feed(rng),
        **_generate_model_tables(rng),
    }


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as a directory containing two Parquet part files."""
    for name, rows in tables.items():
        for part in range(2):
            write_part(folder, name, part, rows[part::2])
    return str(folder)


def write_part(folder: Path, name: str, part: int, rows: Sequence[tuple]) -> None:
    schema = ARROW_SCHEMAS[name]
    table_folder = folder / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_folder / f"part-{part}.parquet")


def _generate_log_row(
    rng: random.Random, users: Sequence[int], games: Sequence[str]
) -> tuple:
    def sample_skewed(values: Sequence):
        return (
            None
            if rng.random() < 0.03
            else values[int(len(values) * rng.random() ** 2)]
        )

    action = rng.choice(
        ["purchase"] * 10 + ["play"] * 15 + ["Play", "play ", "refund", "", None]
    )
    valid_value = 1.0 if action == "purchase" else rng.randint(1, 400) / 8
    return (
        sample_skewed(users),
        sample_skewed(games),
        action,
        rng.choice([valid_value] * 25 + [None, nan, inf, -inf, 0.0, -3.0]),
    )


def _generate_log_lines(rng: random.Random, log: Sequence[tuple]) -> list[tuple]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(log)
    lines = buffer.getvalue().split("\n") + MALFORMED_LINES * 2
    rng.shuffle(lines)
    file_lines = [
        (rng.choice(["big.csv", "big.csv", "small.csv"]), line) for line in lines
    ]
    file_lines += [
        (name, line)
        for name, content in TYPE_INFERENCE_FILES.items()
        for line in content
    ]
    return [
        (position**3 - 50, name, line)
        for position, (name, line) in enumerate(file_lines)
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 3, 4, tzinfo=UTC)
    day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)
    timestamps = [start + timedelta(hours=6 * step) for step in range(12)] + [
        None,
        start - epsilon,
        start - 400 * day,
    ]
    users = [*USERS, 900, 1000]
    games = [*GAMES, "New", "new"]
    records = [
        (
            rng.choice([1, 2, 10]),
            rng.choice(timestamps),
            *_generate_log_row(rng, users, games),
        )
        for _ in range(400)
    ]
    records += [
        # Play events on and just outside both boundaries of a purchase's window, arriving before the purchases.
        *(
            (1, start + delay, 80, "Game 1", "play", 1.0)
            for delay in (-epsilon, 0 * epsilon, day, day + epsilon)
        ),
        *(
            (2, start + delay, 80, "Game 1", "purchase", 1.0)
            for delay in (0 * epsilon, 0 * epsilon, epsilon)
        ),
        # User 60 adds a sixth game, 61 adds a sixth that a correction reverses, and 62 adds hours to their fifth.
        (1, start, 60, "Game 5", "play", 1.0),
        (1, start, 61, "Game 5", "play", 1.0),
        (10, start, 61, "Game 5", "play", -1.0),
        (2, start, 62, "Game 4", "play", 1.0),
        # Users and games that first appear in later batches.
        (2, start, 81, "Late", "play", 1.0),
        (10, start, 82, "Later", "play", 1.0),
        # One batch whose hours sum to zero, and one with no valid records.
        (3, start, 1, "Game 0", "play", 2.0),
        (3, start, 1, "Game 0", "play", -2.0),
        (4, None, None, None, None, None),
    ]
    rows = [(record_id, *record) for record_id, record in enumerate(records)]
    return rows + rng.sample(rows, 40) + [rows[400]] * 200


def _generate_model_tables(rng: random.Random) -> dict[str, list[tuple]]:
    runs = [
        ("001", "full", 3, 0.05, 2.5),
        ("1e3", "full", 2, 0.1, 2.5),
        ("a/b", "filtered", 4, 0.1, 2.4),
        ("diverged", "filtered", 1, 0.1, nan),
        ("games only", "full", 2, 0.1, 2.0),
        ("users only", "filtered", 2, 0.1, -inf),
        ("stopped", "Full", 2, 0.1, None),
    ]
    ranks = {run[0]: run[2] for run in runs} | {"untracked": 2}

    def make_factors(run_id: str, keys: Sequence) -> list[tuple]:
        sampled_keys = rng.sample(
            keys, 3 if run_id == "diverged" else len(keys) * 3 // 4
        )
        return [
            (
                run_id,
                key,
                [rng.choice([0, 0, 0.25, 0.5, 1]) for _ in range(ranks[run_id])],
            )
            for key in sampled_keys
        ]

    return {
        "model_runs": runs,
        "user_factors": [
            row
            for run in ranks
            if run != "games only"
            for row in make_factors(run, [*USERS, 70, 777])
        ],
        "game_factors": [
            row
            for run in ranks
            if run != "users only"
            for row in make_factors(run, [*GAMES, "Withdrawn"])
        ],
    }
