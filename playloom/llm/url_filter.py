"""Filter captures against URL blocklists and allowlists as of each page's fetch time.

Each list is a change log with list_name, verdict (`block` or `allow`), pattern, change (`add` or `remove`) and
dated_at. A pattern is a domain with an optional path, and also matches its subdomains and subpaths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.llm.expressions import WHITESPACE_CHARS, let
from playloom.llm.resources import shuffle_partitions, run_and_checkpoint
from playloom.llm.rows import ROW_KEY, pack_rows, row_key, unpack_rows, join_on_row_key
from playloom.runtime.scratch import materialise

# Scheme, user, host (group 1), port, path (group 2), query and fragment. All but the host are optional.
URL_PATTERN = (
    rf"(?s)^[{WHITESPACE_CHARS}]*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?)?(\[[0-9A-Fa-f:.]+\]|[^/?#:@{WHITESPACE_CHARS}]+)"
    rf"(?::[0-9]+)?(/[^?#]*)?(?:[?#].*|[{WHITESPACE_CHARS}]*)$"
)

_MAX_TIMESTAMP = (1 << 63) - 1
_PERIOD_MICROSECONDS = 30 * 24 * 3600 * 10**6
_ENTRY_KEY = ["list_name", "verdict", "pattern"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Build the [`valid_from`, `valid_to`) intervals in which each entry was listed. `valid_to` is null if it still is.

    Patterns are normalised like URLs. Adding a listed entry or removing an unlisted one is a no-op, and a removal
    takes precedence over an addition with the same timestamp. Undated or malformed changes are ignored.
    """
    pattern = F.concat_ws(
        "/", F.array_join(_host_labels("pattern"), "."), _path_segments("pattern")
    ).alias("pattern")
    is_supported_change = F.col("verdict").isin("block", "allow") & F.col(
        "change"
    ).isin("add", "remove")
    valid_changes = changes.filter(
        is_supported_change
        & (F.size(_host_labels("pattern")) > 0)
        & F.col("dated_at").isNotNull()
    )
    normalised = valid_changes.select(
        "list_name", "verdict", pattern, F.col("dated_at").cast("timestamp"), "change"
    )
    states = normalised.groupBy(*_ENTRY_KEY, "dated_at").agg(
        F.bool_and(F.col("change") == "add").alias("listed")
    )

    entry_window = Window.partitionBy(*_ENTRY_KEY).orderBy("dated_at")
    transitions = states.withColumn(
        "was_listed", F.lag("listed", 1, False).over(entry_window)
    ).filter("listed != was_listed")
    intervals = transitions.withColumns(
        {
            "valid_from": F.col("dated_at"),
            "valid_to": F.lead("dated_at").over(entry_window),
        }
    )
    return intervals.filter("listed").select(*_ENTRY_KEY, "valid_from", "valid_to")


def classify_captures(
    captures: DataFrame, intervals: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Return every capture with the `verdict` for its `url` as of `fetched_at`, and a `kept` flag.

    Matching entries valid at that time are ranked by longest host, longest path, block before allow, then list name.
    The top entry sets the verdict, and its list_name, pattern and valid_from are also returned. Captures with no
    match are `unlisted` and kept. Captures whose URL is null or has no host are `invalid` and not kept.
    Captures with a null `fetched_at` are checked against the current lists. Duplicate rows get the same verdict.
    """
    key = row_key(id_column, "url", "fetched_at")
    capture_urls = captures.select(*key, "url", "fetched_at")
    best_matches = run_and_checkpoint(
        captures.sparkSession,
        lambda: _find_best_matching_entries(capture_urls, materialise(intervals)),
    )
    verdict = F.when(
        F.size(_host_labels("row.url")) > 0, F.coalesce("verdict", F.lit("unlisted"))
    ).otherwise("invalid")
    output_columns = {"verdict": verdict, "kept": verdict.isin("allow", "unlisted")}
    output_columns |= {
        name: F.col(name) for name in ("list_name", "pattern", "valid_from")
    }
    return unpack_rows(
        join_on_row_key(pack_rows(captures, key), best_matches, "left"), output_columns
    )


def _find_best_matching_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    num_labels = F.size(_host_labels("pattern"))
    num_segments = F.size(_path_segments("pattern"))
    max_depths = intervals.agg(
        F.coalesce(F.max(num_labels), F.lit(1)),
        F.coalesce(F.max(num_segments), F.lit(0)),
    ).first()
    probes = captures.filter(F.size(_host_labels("url")) > 0).select(
        *ROW_KEY,
        F.coalesce(
            F.unix_micros(F.col("fetched_at").cast("timestamp")),
            F.lit(_MAX_TIMESTAMP - 1),
        ).alias("moment"),
        F.explode(_covering_patterns("url", *max_depths)).alias("pattern"),
    )
    precedence = F.struct(
        -num_labels,
        -num_segments,
        F.col("verdict") == "allow",
        *_ENTRY_KEY,
        "valid_from",
    )
    best_matches = (
        _as_of_join(probes, intervals)
        .groupBy(*ROW_KEY)
        .agg(F.min(precedence).alias("best"))
    )
    return best_matches.select(
        *ROW_KEY,
        *[F.col("best")[name].alias(name) for name in (*_ENTRY_KEY, "valid_from")],
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to its pattern's intervals that contain its timestamp (at most one per list and verdict).

    The join key is the pattern, a 30-day time bucket and a salt. Salting spreads very large sites across tasks to
    avoid skew, and bucketing compares each probe only with the intervals that overlap its time bucket.
    """
    salt = F.pmod(F.xxhash64(*ROW_KEY), F.lit(shuffle_partitions(probes.sparkSession)))
    probes = probes.withColumns({"period": _time_bucket(F.col("moment")), "salt": salt})
    join_keys = ["pattern", "period", "salt"]

    start_micros = F.unix_micros("valid_from")
    end_micros = F.coalesce(F.unix_micros("valid_to"), F.lit(_MAX_TIMESTAMP))
    candidates = (
        probes.groupBy("pattern", "period")
        .agg(F.collect_set("salt").alias("salts"))
        .join(intervals, "pattern")
    )
    overlapping = candidates.filter(
        F.col("period").between(_time_bucket(start_micros), _time_bucket(end_micros))
    )
    salted_intervals = materialise(
        overlapping.withColumn("salt", F.explode("salts")).drop("salts")
    )
    return probes.join(salted_intervals, join_keys).filter(
        (start_micros <= F.col("moment")) & (F.col("moment") < end_micros)
    )


def _time_bucket(timestamp_micros: Column) -> Column:
    return F.call_function("div", timestamp_micros, F.lit(_PERIOD_MICROSECONDS))


def _covering_patterns(url_column: str, max_labels: int, max_segments: int) -> Column:
    """Generate every pattern that matches the URL, up to the maximum host and path depth found on any list."""

    def build_domain_suffixes(labels: Column) -> Column:
        depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(
            depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
        )

    def build_patterns(segments: Column) -> Column:
        depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))

        def append_path_prefixes(domain: Column) -> Column:
            return F.transform(
                depths,
                lambda depth: F.concat_ws("/", domain, F.slice(segments, 1, depth)),
            )

        return F.flatten(
            F.transform(
                let(_host_labels(url_column), build_domain_suffixes),
                append_path_prefixes,
            )
        )

    return let(_path_segments(url_column), build_patterns)


def _host_labels(url_column: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_column, URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_column: str) -> Column:
    return F.array_remove(
        F.split(
            F.btrim(F.regexp_extract(url_column, URL_PATTERN, 2), F.lit(" \t\r\n")), "/"
        ),
        "",
    )
