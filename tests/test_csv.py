"""Tests for strict CSV parsing and loading. The malformed lines are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from playloom.functions.csv_fields import unquote_field, is_valid_line, split_fields
from playloom.operators.csv_lines import parse_lines, rejected_lines
from playloom.plans.ingest import clean_csv_exports, load_csv
from playloom.plans.inspection import inspect_csv_folder
from playloom.sources import csv_files
from playloom.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.frames import make_df

# Maps each parser state to the next state after a quote, a comma and any other character; None is a parse error.
TRANSITIONS = {
    "start": ("quoted", "start", "plain"),
    "plain": (None, "start", "plain"),
    "quoted": ("closed", "quoted", "quoted"),
    "closed": ("quoted", "start", None),
}


def reference_parse_fields(line: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for char in line:
        prev_state = state
        state = TRANSITIONS[state]['",'.find(char)]
        if state is None:
            return None
        if state == "start":
            fields.append("")
        elif char != '"' or prev_state == "closed":
            fields[-1] += char
    return None if state == "quoted" else [field or None for field in fields]


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "week 1+2.csv").write_bytes(
        b'1,"A, the ""Sequel""",play,1.5\r\n2,"open,play,1\r\n3,NA,purchase,\r\n'
    )
    (export_dir / "week 3.csv").write_bytes(
        b'user_id,game,action,value\n01,"A, the ""Sequel""",play,2\n,B,play,1'
    )
    return export_dir


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\\', repeat=length)
    ]
    split_df = make_df(spark, zip(lines), "line string").select(
        "line", F.transform(split_fields(F.col("line")), unquote_field)
    )
    assert dict(split_df.collect()) == {
        line: reference_parse_fields(line) for line in lines
    }


def test_is_valid_line_agrees_with_parse_lines(spark):
    fields = ["", '""', "1", '"1"', "-1.5", '"-1.5"', "1" * 19, "a", '"', '","', '"1""']
    lines_df = make_df(
        spark, zip(map(",".join, product(fields, repeat=4))), "line string"
    )
    validity_df = (
        parse_lines(lines_df)
        .select(is_valid_line(F.col("line")), F.col("reason").isNull())
        .distinct()
    )
    assert_same_rows(validity_df, [(True, True), (False, False)])


def test_peek_returns_header_line(spark, exports):
    assert_same_rows(
        csv_files.peek(spark, str(exports / "week 3.csv"), 1),
        [("user_id,game,action,value",)],
    )


def test_write_and_read_lines_round_trip(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "log_lines")
    export_dir = str(tmp_path / "exports")
    csv_files.write_lines(lines_df, export_dir)
    assert_same_rows(csv_files.read_lines(spark, export_dir), lines_df.drop("line_id"))


def test_special_file_names_and_byte_order_marks_do_not_drop_lines(
    spark, tmp_path, store
):
    bom_line = "\N{BYTE ORDER MARK}5,G,play,1"
    file_lines = [
        ("c.csv._COPYING_", "1,A,play,1"),
        ("", "2,A,play,1"),
        ("_a.parts", "x"),
        *[("marked.csv", bom_line)] * 30,
    ]
    lines_df = make_df(
        spark,
        [(idx, *line) for idx, line in enumerate(file_lines)],
        SCHEMAS["log_lines"],
    )
    csv_dir = tmp_path / "csv"
    csv_files.write_lines(lines_df, str(csv_dir))
    valid_df, quarantine_df = load_csv(str(csv_dir), store)
    assert valid_df.count() == 2
    assert_same_rows(
        quarantine_df, rejected_lines(lines_df).select(quarantine_df.columns)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(1, 3001))))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    lines_df = csv_files.read_numbered_lines(session, str(tmp_path))
    assert_same_rows(
        lines_df, [("long.csv", line_no, str(line_no)) for line_no in range(1, 3001)]
    )


def test_inspect_csv_folder_profiles_files_and_records_malformed_lines(
    spark, exports, store
):
    summary_df = inspect_csv_folder(spark, str(exports), store.folder)
    assert_same_rows(
        summary_df.withColumn("first_lines", F.get("first_lines", 2)),
        [
            (
                "week 1+2.csv",
                3,
                "3,NA,purchase,",
                False,
                ["int", "string", "string", "double"],
                1,
                2,
                2,
            ),
            ("week 3.csv", 3, ",B,play,1", True, ["string"] * 4, 1, 1, 1),
        ],
    )
    assert_same_rows(
        store.read("bad_lines").select("line_no", "reason"),
        [(2, "bad_quoting"), (1, "bad_user_id")],
    )


def test_load_csv_quarantines_only_malformed_lines_and_is_idempotent(exports, store):
    load_csv(str(exports), store)
    valid_df, quarantine_df = load_csv(str(exports), store)
    title = 'A, the "Sequel"'
    assert_same_rows(
        valid_df,
        [
            (1, title, "play", 1.5),
            (3, "NA", "purchase", None),
            (1, title, "play", 2.0),
            (None, "B", "play", 1.0),
        ],
    )
    assert_same_rows(
        quarantine_df,
        [
            ("week 1+2.csv", '2,"open,play,1', "bad_quoting"),
            ("week 3.csv", "user_id,game,action,value", "bad_user_id"),
        ],
    )


def test_clean_csv_exports_merges_files_and_quarantines_null_keys(
    spark, exports, store
):
    clean_df = clean_csv_exports(spark, str(exports), store.folder)
    assert_same_rows(
        clean_df, [(1, 'A, the "Sequel"', "play", 3.5), (3, "NA", "purchase", 1.0)]
    )
    assert (
        store.read("loaded_log").filter("reason = 'null_key'").first().line
        == ",B,play,1"
    )


@pytest.mark.parametrize("infer_types, id_type", [(False, "bigint"), (True, "int")])
def test_read_trusted_csv_with_explicit_or_inferred_schema(
    spark, tmp_path, infer_types, id_type
):
    (tmp_path / "log.csv").write_text('1,"A, ""B""",play,1.5\n')
    log_df = csv_files.read_trusted_csv(spark, str(tmp_path / "log.csv"), infer_types)
    assert log_df.dtypes == [
        ("user_id", id_type),
        ("game", "string"),
        ("action", "string"),
        ("value", "double"),
    ]
    assert_same_rows(log_df, [(1, 'A, "B"', "play", 1.5)])
