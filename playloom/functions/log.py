"""Validation rules and expressions for the interaction log columns user_id, game, action and value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playloom.functions.stats import is_finite

PURCHASE = "purchase"
PLAY = "play"

USER_GAME_KEY = ("user_id", "game")
USER_GAME_ACTION_KEY = ("user_id", "game", "action")
LOG_COLUMNS = ("user_id", "game", "action", "value")


def is_purchase() -> Column:
    return F.col("action") == PURCHASE


def is_play() -> Column:
    return F.col("action") == PLAY


def has_keys() -> Column:
    return F.col("user_id").isNotNull() & F.col("game").isNotNull()


def has_known_action() -> Column:
    """Check whether the action is exactly 'purchase' or 'play'. The result is never null."""
    return F.col("action").isNotNull() & F.col("action").isin(PURCHASE, PLAY)


def is_valid_row() -> Column:
    """Check whether the row has a user, a game and a known action. Other rows are excluded from the analysis."""
    return has_keys() & has_known_action()


def invalid_reason() -> Column:
    """Return the row's quarantine reason, or null for a valid row."""
    return F.when(~has_keys(), "null_key").when(~has_known_action(), "unknown_action")


def play_hours() -> Column:
    """Return the hours played: `value` for a play row with a finite value, otherwise null."""
    return F.when(is_play() & is_finite(F.col("value")), F.col("value"))


def is_invalid_purchase() -> Column:
    """Check whether the row is a purchase whose value is null or not equal to 1."""
    return is_purchase() & ~F.col("value").eqNullSafe(1.0)


def is_invalid_play() -> Column:
    """Check whether the row is a play whose value is not a finite positive number."""
    return is_play() & ~(play_hours() > 0).eqNullSafe(True)
