"""Column expressions shared by the jobs: missing values, lenient parsing, genres, keys."""

from reelhouse.functions.missing import MISSING_TOKENS, is_missing, present_or_null
from reelhouse.functions.numbers import NUMBER_PATTERN, parse_count, parse_double, is_number
from reelhouse.functions.dates import parse_release_date
from reelhouse.functions.genres import (
    strip_brackets,
    raw_genre_tokens,
    canonical_token,
    genre_list,
)
from reelhouse.functions.titles import title_key, nfc
from reelhouse.functions.periods import period_label

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "present_or_null",
    "NUMBER_PATTERN",
    "parse_count",
    "parse_double",
    "is_number",
    "parse_release_date",
    "strip_brackets",
    "raw_genre_tokens",
    "canonical_token",
    "genre_list",
    "title_key",
    "nfc",
    "period_label",
]
