"""Game title normalisation for comparisons that ignore case, spacing and Unicode form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = "[ \t\N{NO-BREAK SPACE}]+"


def normalise_title(title: Column) -> Column:
    """Normalise a title to lowercase Unicode NFC, then collapse and trim whitespace."""
    to_nfc = F.pandas_udf(lambda titles: titles.str.normalize("NFC"), "string")
    return F.trim(F.regexp_replace(F.lower(to_nfc(title)), _WHITESPACE_PATTERN, " "))
