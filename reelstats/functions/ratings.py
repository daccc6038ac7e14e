"""Rating-level expressions: validity, recency ordering and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def is_finite(value: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def is_valid_rating() -> Column:
    """A usable rating row: both ids present and a finite score.

    Out-of-range finite scores stay; the timestamp is not checked.
    """
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & is_finite(F.col("rating"))


def recency_key(ts: Column, rating: Column, *tie_breaks: Column) -> Column:
    """Orderable struct that puts the most recent version of a rating last.

    A greater ``ts`` is more recent, a null ``ts`` is the oldest, and on equal
    ``ts`` the extra tie-break columns and then the higher rating win.
    ``max`` over this key keeps the current version of a (user, movie) pair.
    """
    fields = [ts.isNotNull().alias("has_ts"), F.coalesce(ts, F.lit(0)).alias("ts_value")]
    fields += [c.alias(f"tie_{i}") for i, c in enumerate(tie_breaks)]
    fields.append(rating.alias("score"))
    return F.struct(*fields)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone.

    Null for a value so far off that no date exists for it.
    """
    return F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).try_cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_date(ts), "month")
