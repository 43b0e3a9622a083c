"""Test point-in-time URL filtering with blocklists and allowlists, using fictitious domains."""

import random
from datetime import UTC, datetime, timedelta

from playloom.llm.url_filter import classify_captures, build_validity_intervals
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns

CHANGES_SCHEMA = "list_name string, verdict string, pattern string, change string, dated_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def day(offset: float | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(1969, 11, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def intervals_of(spark, changes: list[tuple]):
    return build_validity_intervals(
        make_df(
            spark, [(*change[:4], day(change[4])) for change in changes], CHANGES_SCHEMA
        )
    )


def test_applies_most_specific_rule_active_at_fetch_time(spark):
    changes = [
        *[
            ("spam", "block", "Bad.example", change, day_no)
            for change, day_no in [("add", 10), ("add", 12), ("remove", 20)]
        ],
        ("spam", "block", "http://bad.example/", "add", 300),
        ("reviewed", "allow", "bad.example/docs/", "add", 0),
        (None, "block", "bad.example/docs", "add", 15),
        ("reviewed", "allow", "good.bad.example", "add", 0),
        *[
            ("spam", "block", "brief.example", change, 5)
            for change in ("add", "remove")
        ],
        ("spam", "block", "undated.example", "add", None),
        ("spam", "block", None, "add", 0),
        ("spam", None, "example", "add", 0),
    ]
    cases = [
        ("https://bad.example", 9.99, "unlisted"),
        ("https://bad.example", 10, "block"),
        ("https://bad.example", 20, "unlisted"),
        ("HTTP://user:pw@WWW.BAD.example.:8080/a?b=c#d", 19.99, "block"),
        ("https://bad.example/" + "a/" * 50_000, 301, "block"),
        ("bad.example", None, "block"),
        ("https://notbad.example/bad.example?bad.example", 11, "unlisted"),
        ("https://bad.example@fine.example/", 11, "unlisted"),
        ("https://bad.example/docs/1", 11, "allow"),
        ("https://bad.example/docs/1", 16, "block"),
        ("https://bad.example/docsfake", 11, "block"),
        ("https://good.bad.example/docs", 16, "allow"),
        *[
            (url, 6, "unlisted")
            for url in ("brief.example", "undated.example", "http://[::1]:80/")
        ],
        *[
            (url, 11, "invalid")
            for url in (
                None,
                None,
                "",
                "https://",
                "not a url",
                "mailto:me@bad.example",
            )
        ],
    ]
    rows = [(None, url, day(day_no)) for url, day_no, _ in cases]
    captures_df = with_conflicting_columns(
        make_df(spark, rows, CAPTURES_SCHEMA), "verdict", "pattern"
    )
    actual = classify_captures(captures_df, intervals_of(spark, changes)).collect()
    assert_extra_columns_preserved(actual)
    assert all(row.kept == (row.verdict in ("allow", "unlisted")) for row in actual)
    assert_same_rows(
        [
            (row.url, row.fetched_at and row.fetched_at.astimezone(UTC), row.verdict)
            for row in actual
        ],
        [(url, day(day_no), verdict) for url, day_no, verdict in cases],
    )


def test_frequently_updated_lists_match_change_log_replay(no_broadcast):
    rng = random.Random(0)
    hosts = ["hot.example"] * 4 + ["a.example", "b.example"]
    changes = [
        (
            rng.choice("xy"),
            "block",
            rng.choice(hosts),
            rng.choice(["add", "remove"]),
            rng.randrange(200),
        )
        for _ in range(150)
    ]
    captures = [
        (page_id, rng.choice(hosts), rng.randrange(220)) for page_id in range(600)
    ]

    def find_active_blocklist(host: str, fetch_day: int) -> str | None:
        history = sorted(
            (day_no, change, name)
            for name, _, pattern, change, day_no in changes
            if pattern == host
        )
        latest = {
            name: change for day_no, change, name in history if day_no <= fetch_day
        }
        return min(
            (name for name, change in latest.items() if change == "add"), default=None
        )

    captures_df = make_df(
        no_broadcast,
        [(page_id, host, day(day_no)) for page_id, host, day_no in captures],
        CAPTURES_SCHEMA,
    )
    result_df = classify_captures(
        captures_df, intervals_of(no_broadcast, changes)
    ).select("page_id", "list_name")
    assert_same_rows(
        result_df,
        [
            (page_id, find_active_blocklist(host, day_no))
            for page_id, host, day_no in captures
        ],
    )


def test_handles_empty_lists_and_empty_captures(spark):
    captures_df = make_df(spark, [(1, "a.example", day(1))], CAPTURES_SCHEMA)
    assert (
        classify_captures(captures_df, intervals_of(spark, [])).first().verdict
        == "unlisted"
    )
    assert classify_captures(
        captures_df.limit(0),
        intervals_of(spark, [("x", "block", "a.example", "add", 0)]),
    ).isEmpty()
