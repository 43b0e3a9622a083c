"""Finding credentials in texts: by their usual forms, and by how random they look. Built-in functions only."""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.llm.expressions import let, empty_if_null, running_sums

# The usual forms: a value assigned to a telling name, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"

SECRET_KINDS = ("assign", "access", "hex", "random")

_TOKEN_CHARS = "A-Za-z0-9+/_-"
# Characters are numbered by their ASCII code from "*", which stands for the start of a token, up to "z".
_START, _SYMBOLS = "*", ord("z") - ord("*") + 1
_SMOOTHING = 0.1


@dataclass(frozen=True)
class RandomnessModel:
    """Two Markov chains over characters, one of random strings and one of ordinary identifiers.

    `evidence` holds, for each pair of characters, how much likelier the first chain finds it, in hundredths of a bit.
    """

    evidence: tuple[int, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Count the character pairs in each `token` by its label `is_random`. Rows with a null are ignored."""
        token = F.regexp_replace("token", f"[^{_TOKEN_CHARS}]", "")
        pairs = samples.filter("is_random IS NOT NULL").select(
            "is_random", F.explode(_bigram_codes(token)).alias("pair")
        )
        counts, totals = Counter(), Counter()
        for is_random, pair, count in (
            pairs.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random, pair] = count
            totals[is_random, pair // _SYMBOLS] += count

        def chance(is_random: bool, pair: int) -> float:
            seen = (counts[is_random, pair] + 1 / _SYMBOLS) / (
                totals[is_random, pair // _SYMBOLS] + 1
            )
            return (1 - _SMOOTHING) * seen + _SMOOTHING / _SYMBOLS

        ratios = (
            chance(True, pair) / chance(False, pair) for pair in range(_SYMBOLS**2)
        )
        return cls(tuple(round(100 * math.log2(ratio)) for ratio in ratios))

    def log_likelihood_ratio(self, token: Column) -> Column:
        """In bits; above zero if the token is likelier to be random than ordinary."""
        table = F.split(F.lit(",".join(map(str, self.evidence))), ",").cast(
            "array<int>"
        )
        return (
            F.aggregate(
                _bigram_codes(token),
                F.lit(0).cast("long"),
                lambda so_far, pair: so_far + table[pair],
            )
            / 100
        )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = 16,
    min_bits: float = 12.0,
    min_bits_per_char: float = 0.5,
) -> DataFrame:
    """Add `secrets`: the kind, start and end (code points from 0, end excluded) of every finding in the whole text.

    Each of the usual forms is matched by itself, leftmost first. The kind `random` adds every other token of at
    least `min_chars` characters whose log-likelihood ratio reaches both limits. Findings are ordered by start, then
    as in KINDS. A null or empty text has none, and every row is scanned by itself, without any shuffle.
    """
    text = empty_if_null("text")

    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def looks_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) >= F.greatest(
            F.lit(min_bits), min_bits_per_char * F.length(token)
        )

    found = F.concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, is_long_enough),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_PATTERN),
        _find_match_spans(
            text, "random", f"[{_TOKEN_CHARS}]{{{min_chars},}}", looks_random
        ),
    )
    return docs.withColumn("secrets", let(F.sort_array(found), _label_findings))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """The accepted matches of a pattern. Their positions follow from the lengths of the matches and of the gaps."""

    def span(match: Column, end: Column) -> Column:
        place = [
            (end - match["chars"]).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("kind"),
            end.alias("end"),
        ]
        return F.when(match["accepted"], F.struct(*place))

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_sums(
            F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + match["chars"])
        )
        spans = F.array_compact(F.zip_with(matches, ends, span))
        return F.when(F.array_contains(matches["accepted"], True), spans).otherwise(
            F.array()
        )

    def judged(match: Column) -> Column:
        return F.struct(F.length(match).alias("chars"), accept(match).alias("accepted"))

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), judged), located
    )


def _label_findings(spans: Column) -> Column:
    def is_new(span: Column, at: Column) -> Column:
        before = F.get(spans, at - 1)
        return F.coalesce(
            (span["start"] != before["start"]) | (span["end"] != before["end"]),
            F.lit(True),
        )

    def named(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(F.filter(spans, is_new), named)


def _bigram_codes(token: Column) -> Column:
    """A number for each character together with the one before it."""

    def pairs(codes: Column) -> Column:
        return F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, before: codes[before] * _SYMBOLS + code,
        )

    characters = F.split(F.concat(F.lit(_START), token), "")
    return let(
        F.transform(characters, lambda character: F.ascii(character) - ord(_START)),
        pairs,
    )
