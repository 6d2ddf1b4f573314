"""Tokenizing lines on single spaces, and folding tokens into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of characters that are neither letters nor digits.
_OUTER_NON_WORD = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def space_tokens(value: Column) -> Column:
    """Array of the space-separated tokens of a line.

    Trailing spaces are dropped, then the line is split on every single space,
    so leading or doubled spaces give empty tokens.  An empty line is one empty
    token; a line of spaces only gives no token.  Tabs, punctuation and case
    stay inside tokens.
    """
    stripped = F.rtrim(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when((value != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .when(value == F.lit(""), F.array(F.lit("")))
        .otherwise(F.split(stripped, " ", -1))
    )


def fold_word(token: Column) -> Column:
    """Lower-case a token and strip the non-letter, non-digit characters
    around it; what remains may be empty."""
    return F.regexp_replace(F.lower(token), _OUTER_NON_WORD, "")
