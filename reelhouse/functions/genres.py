"""Genre list handling.

Genres arrive as the text of a Python list, e.g. ``['Drama', 'Crime']``. The published
genre table splits that text on bare commas and only removes single quotes, so tokens
keep their leading spaces; the trimmed form strips spaces and double quotes and drops
empty and repeated tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.missing import _col


def strip_brackets(c: Column | str) -> Column:
    """Remove every leading ``[`` and every trailing ``]`` (one-sided, repeated)."""
    return F.regexp_replace(_col(c), r"^\[+|\]+$", "")


def raw_genre_tokens(genre: Column | str) -> Column:
    """Split bracket-free genre text on every comma and drop single quotes; untrimmed."""
    return F.transform(F.split(_col(genre), ","), lambda t: F.replace(t, F.lit("'"), F.lit("")))


def canonical_token(token: Column | str) -> Column:
    """A genre token without leading or trailing spaces and double quotes; case kept."""
    return F.regexp_replace(_col(token), r'^[ "]+|[ "]+$', "")


def genre_list(genre: Column | str) -> Column:
    """Distinct non-empty canonical tokens in first-seen order; null for null input."""
    tokens = F.transform(raw_genre_tokens(genre), canonical_token)
    return F.array_distinct(F.filter(tokens, lambda t: t != ""))
