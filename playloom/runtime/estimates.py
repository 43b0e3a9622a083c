"""Query plan estimates, obtained from optimizer statistics without executing the query."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_SCAN_NODES = {
    "Relation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}
_PLAN_NODE_PATTERN = re.compile(
    r"^[ :+-]*(\w+).*?Statistics\(sizeInBytes=([^,)]+)", re.MULTILINE | re.DOTALL
)
_SIZE_PATTERN = re.compile(r"(-?[\d.]+(?:e\+\d+)?) *([kmgtpe]?)")


class PlanEstimate(NamedTuple):
    """Estimated plan properties. Sizes derive from input file sizes and ignore filtering and aggregation."""

    fits_broadcast: bool
    only_scans: bool


def estimate_plan(df: DataFrame) -> PlanEstimate:
    """Whether the rows lie within spark.sql.autoBroadcastJoinThreshold, and whether reading them takes only a scan."""
    spark = df.sparkSession
    (explain_row,) = spark.sql("EXPLAIN COST TABLE {rows}", rows=df).collect()
    nodes = _PLAN_NODE_PATTERN.findall(
        explain_row.plan.partition("== Physical Plan ==")[0]
    )
    return PlanEstimate(
        _parse_bytes(nodes[0][1]) <= get_broadcast_threshold(spark),
        all(name in _SCAN_NODES for name, _ in nodes),
    )


def get_broadcast_threshold(spark: SparkSession) -> float:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _parse_bytes(size: str) -> float:
    number, unit = _SIZE_PATTERN.match(size.lower()).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit or " ")
