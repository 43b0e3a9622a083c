"""Common table expressions and SQL fragments shared by the query modules."""

CLEAN_CTE = """
used AS (
    SELECT * FROM interactions WHERE user_id IS NOT NULL AND game IS NOT NULL AND action IN ('purchase', 'play')
),
bought AS (SELECT user_id, game, count(*) AS purchases FROM used WHERE action = 'purchase' GROUP BY ALL),
played AS (
    SELECT user_id, game, sum(value) FILTER (isfinite(value)) AS hours FROM used WHERE action = 'play' GROUP BY ALL
),
clean AS (
    SELECT user_id, game, 'purchase' AS action, purchases::DOUBLE AS value FROM bought
    UNION ALL SELECT user_id, game, 'play', hours FROM played
)"""

TOTALS_CTE = f"""{CLEAN_CTE},
game_totals AS (
    SELECT * FROM (SELECT game, sum(purchases)::DOUBLE AS purchases FROM bought GROUP BY ALL)
    FULL JOIN (SELECT game, count(*) AS instances, sum(hours) AS hours FROM played GROUP BY ALL) USING (game)
),
user_totals AS (
    SELECT * FROM (SELECT user_id, count(DISTINCT game) AS games FROM used GROUP BY ALL)
    LEFT JOIN (SELECT user_id, sum(purchases)::DOUBLE AS purchases FROM bought GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, count(*) AS instances, sum(hours) AS hours FROM played GROUP BY ALL) USING (user_id)
)"""

PAIRS_CTE = """
pairs AS (
    SELECT user_id, game, sum(value) AS hours, ln(1 + sum(value)) AS rating,
        count(*) OVER (PARTITION BY user_id) AS game_count
    FROM interactions WHERE user_id IS NOT NULL AND game IS NOT NULL AND action = 'play' AND isfinite(value)
    GROUP BY user_id, game HAVING sum(value) > 0
)"""

INDICES_CTE = f"""{PAIRS_CTE},
user_indices AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id::VARCHAR) - 1 AS user_id_index
    FROM pairs GROUP BY user_id
),
game_indices AS (
    SELECT game, row_number() OVER (ORDER BY count(*) DESC, game) - 1 AS game_index FROM pairs GROUP BY game
)"""

SAVED_RUNS_CTE = "saved AS (SELECT run_id FROM user_factors INTERSECT SELECT run_id FROM game_factors)"

SCORE_EXPR = "list_dot_product(u.features::DOUBLE[], g.features::DOUBLE[])"

TOP_FIVE_CTE = f"""
scores AS (
    SELECT run_id, user_id, game, {SCORE_EXPR} AS predicted_rating
    FROM user_factors AS u JOIN game_factors AS g USING (run_id)
),
top_five AS (
    SELECT run_id, user_id,
        row_number() OVER (PARTITION BY run_id, user_id ORDER BY predicted_rating DESC, game)::INTEGER AS place,
        game, predicted_rating
    FROM scores QUALIFY place <= 5
)"""

FEED_RECORDS_CTE = """
records AS (SELECT DISTINCT * FROM interaction_feed),
used_records AS (
    SELECT * FROM records WHERE user_id IS NOT NULL AND game IS NOT NULL AND action IN ('purchase', 'play')
)"""

CLEAN_VALUE_EXPR = (
    "if(action = 'purchase', count(*), sum(value) FILTER (isfinite(value)))::DOUBLE"
)

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""

PARSED_LINES_CTE = f"""
split_lines AS (
    SELECT *, regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{3}}') AS has_four,
        list_transform(
            regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM log_lines
),
checked_lines AS (
    SELECT *, CASE
        WHEN line = '' THEN 'empty_line'
        WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'bad_quoting'
        WHEN NOT has_four THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_user_id'
        WHEN NOT regexp_full_match(fields[4], '-?[0-9]+([.][0-9]+)?') THEN 'bad_value'
    END AS reason
    FROM split_lines
),
good_lines AS (
    SELECT file_name, try_cast(fields[1] AS BIGINT) AS user_id, fields[2] AS game, fields[3] AS action,
        try_cast(fields[4] AS DOUBLE) AS value
    FROM checked_lines WHERE reason IS NULL
)"""


def build_bin_sql(value: str, partition_key: str) -> str:
    """Build SQL that assigns a value to one of 30 equal-width bins between its partition's minimum and maximum."""
    low, high = (
        f"{agg_func}({value}) OVER (PARTITION BY {partition_key})"
        for agg_func in ("min", "max")
    )
    return f"if({high} = {low}, 0, least(29, floor(30 * ({value} - {low}) / ({high} - {low}) + 1e-9)))::INTEGER"


def correlation(name: str, table: str, x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of two columns, labelled with `name`."""
    return f"""
SELECT '{name}' AS comparison, count(*) AS points,
    CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS correlation
FROM {table} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""


def build_top_ten_sql(key: str) -> str:
    """Build SQL that selects the top ten rows per metric from `amounts`."""
    return f"""
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY round(amount, 2) DESC, {key})::INTEGER AS place,
    {key}, amount
FROM amounts WHERE amount IS NOT NULL QUALIFY place <= 10"""
