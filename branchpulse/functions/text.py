"""Text expressions used by cleaning, tokenising and scoring.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text stored for a review whose text is missing or empty.
PLACEHOLDER_TEXT = "Avis non disponible"

# Java's POSIX class \p{Punct}: exactly the 32 ASCII punctuation marks
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ . Without (?U) it does not touch non-ASCII marks.
ASCII_PUNCTUATION = r"\p{Punct}"

# Runs of Unicode white space, plus the four separators U+001C..U+001F that a
# plain str.split() in Python also treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Any Unicode letter.
LETTER = r"\p{L}"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """'' becomes NULL; everything else, blanks included, is kept."""
    c = col_of(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def strip_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation marks without inserting spaces."""
    return F.regexp_replace(col_of(c), ASCII_PUNCTUATION, "")


def split_words(c: Column | str) -> Column:
    """Split on runs of white space, dropping the empty strings at the edges."""
    return F.filter(F.split(col_of(c), WHITESPACE_RUN), lambda w: w != "")


def drop_words(words: Column, stop_words: list[str]) -> Column:
    """Remove every word found in ``stop_words``; order and repeats stay."""
    if not stop_words:
        return words
    return F.filter(words, lambda w: ~w.isin(stop_words))


def clean_text(c: Column | str, stop_words: list[str],
               placeholder: str = PLACEHOLDER_TEXT) -> Column:
    """Lower-case, strip ASCII punctuation, drop stop words, join with one space.

    NULL or '' text becomes the placeholder (not lower-cased); text that cleaning
    empties stays ''.
    """
    c = col_of(c)
    words = drop_words(split_words(strip_punctuation(F.lower(c))), stop_words)
    return F.when(c.isNull() | (c == ""), F.lit(placeholder)).otherwise(F.array_join(words, " "))


def tokens(cleaned: Column | str) -> Column:
    """Word tokens of cleaned text: lower-cased, split on white space, order kept."""
    return split_words(F.lower(col_of(cleaned)))


def has_letter(c: Column | str) -> Column:
    return col_of(c).rlike(LETTER)


def sentiment_label(polarity: Column | str) -> Column:
    """Positive above 0, Negative below 0, Neutral at exactly 0."""
    p = col_of(polarity)
    return (F.when(p > 0, F.lit("Positive"))
            .when(p < 0, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def branch_name(name: Column | str) -> Column:
    """A branch is named after its place: the name followed by ' Branch'."""
    return F.concat(F.coalesce(col_of(name), F.lit("")), F.lit(" Branch"))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds as a zone-less UTC timestamp, independent of the session zone."""
    return F.timestamp_add("SECOND", col_of(seconds),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal; independent of the session and process time zones."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def usable_rating(rating: Column | str) -> Column:
    """The rating when it is neither NULL nor NaN, else NULL (0 is a rating)."""
    r = col_of(rating)
    return F.when(F.isnan(r), F.lit(None).cast("double")).otherwise(r)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(ts: Column | str, grain: str) -> Column:
    """First day of the calendar period (one of GRAINS; weeks start on Monday), as a date."""
    if grain not in GRAINS:
        raise ValueError(f"grain is one of {', '.join(GRAINS)}, not {grain!r}")
    day = F.to_date(col_of(ts))
    return day if grain == "day" else F.trunc(day, grain)


def week_start(ts: Column | str) -> Column:
    """Monday that starts the ISO week, as a date."""
    return F.next_day(F.date_sub(F.to_date(col_of(ts)), 7), "Mon")
