"""Text column expressions.

The word splitting here follows the JVM's ``String.split`` rule, which the
text jobs are defined by: trailing empty pieces are dropped, leading and inner
empty pieces are kept, and splitting an empty string gives one empty piece.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_words(c) -> Column:
    """Split at every single space after removing trailing spaces."""
    c = _col(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", _empty_strings())
        .otherwise(F.split(trimmed, " ", -1))
    )


def whitespace_tokens(c) -> Column:
    """Lower-case and split at every whitespace character (tokenizer rule)."""
    low = F.lower(_col(c))
    trimmed = F.regexp_replace(low, r"\s+$", "")
    return (
        F.when(low.isNull(), F.lit(None).cast("array<string>"))
        .when(low == "", F.array(F.lit("")))
        .when(trimmed == "", _empty_strings())
        .otherwise(F.split(trimmed, r"\s", -1))
    )


def word_tokens(c) -> Column:
    """Lower-case, split at every non-word character (ASCII word set), drop empties."""
    return F.filter(F.split(F.lower(_col(c)), r"\W", -1), lambda t: t != "")


def ngrams(tokens, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined with single spaces."""
    tokens = _col(tokens)
    size = F.size(tokens)
    return F.when(tokens.isNull(), F.lit(None).cast("array<string>")).when(
        size < n, _empty_strings()
    ).otherwise(
        F.transform(
            F.sequence(F.lit(1), size - n + 1),
            lambda i: F.array_join(F.slice(tokens, i, n), " "),
        )
    )


def first_last(words) -> tuple[Column, Column]:
    words = _col(words)
    return F.get(words, 0), F.get(words, F.size(words) - 1)
