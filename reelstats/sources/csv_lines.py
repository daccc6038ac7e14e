"""Parsing raw CSV lines of rating and catalogue files.

Raw drops arrive as line tables: ``line_id, file_name, line_no, line``, one
row per line of a CSV file, line 0 being the header. Each line is parsed with
JVM-side string expressions, so parsing is a narrow map over the lines that
scales with them and never leaves whole-stage code generation.

Dialect: fields are split on commas outside double quotes; a quote toggles
quoting, ``""`` inside quotes is a literal quote and enclosing quotes are
removed. Every rejected line keeps a reason naming the first failed check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ratings import is_finite

# A comma is outside quotes when an even number of quotes precedes it; with an
# even total that is an even number after it, with an odd total an odd one.
_SPLIT_EVEN = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_SPLIT_ODD = r',(?=[^"]*+"(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
# A quoted run with its content, "" being an escaped quote inside it.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def csv_fields(line: Column) -> Column:
    """Raw (still quoted) fields of a line; an unclosed quote runs to the end.

    Most lines hold no quote at all and split on every comma; only lines with
    quotes pay for the quote-aware pattern.
    """
    quotes = quote_count(line)
    return (
        F.when(quotes == 0, F.split(line, ",", -1))
        .when(quotes % 2 == 0, F.split(line, _SPLIT_EVEN, -1))
        .otherwise(F.split(line, _SPLIT_ODD, -1))
    )


def unquote(field: Column) -> Column:
    """Field value: enclosing quotes removed and ``""`` inside them read as ``"``."""
    return F.when(F.instr(field, '"') == 0, field).otherwise(
        F.replace(F.regexp_replace(field, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    )


def parse_long(text: Column) -> Column:
    """64-bit integer of an optional '-' and digits, else null (overflow included)."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_finite_double(text: Column) -> Column:
    """Finite double of a plain decimal literal, else null (NaN, Infinity, words, spaces)."""
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(is_finite(value), value)


def _field(i: int) -> Column:
    """The i-th (0-based) field, unquoted; null when the line has fewer fields."""
    return unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1)))


def _parse_once(lines: DataFrame, typed: list[Column]) -> DataFrame:
    """Split each non-header line and type its fields, evaluating the parse once per line.

    The typed fields come out of a one-element ``inline`` generator. Filters
    on them (such as "valid lines only") then stay above the generator
    instead of being pushed below it with the parse expressions copied in.
    """
    split = lines.where(F.col("line_no") != 0).select(
        "line_id", "file_name", "line_no", "line", csv_fields(F.col("line")).alias("_fields")
    )
    return split.select(
        "line_id", "file_name", "line_no", "line", F.inline(F.array(F.struct(*typed)))
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every non-header rating line, parsed: the line columns, typed fields and ``reason``.

    ``reason`` is null for a valid line, else the first failed check:
    ``field_count``, ``bad_user_id``, ``bad_movie_id`` or ``bad_rating``. The
    timestamp never rejects a line; it is null unless it is an integer.
    """
    parsed = _parse_once(
        lines,
        [
            F.size("_fields").alias("_n"),
            parse_long(_field(0)).alias("user_id"),
            parse_long(_field(1)).alias("movie_id"),
            parse_finite_double(_field(2)).alias("rating"),
            parse_long(_field(3)).alias("ts"),
        ],
    )
    reason = (
        F.when(F.col("_n") != 4, "field_count")
        .when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("movie_id").isNull(), "bad_movie_id")
        .when(F.col("rating").isNull(), "bad_rating")
    )
    return parsed.withColumn("reason", reason).drop("_n")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Every non-header catalogue line, parsed: line columns, typed fields and ``reason``.

    ``reason`` is null for a valid line, else ``unclosed_quote``,
    ``field_count`` or ``bad_movie_id``. Title and genres stay verbatim.
    """
    parsed = _parse_once(
        lines,
        [
            (quote_count(F.col("line")) % 2 == 0).alias("_closed"),
            F.size("_fields").alias("_n"),
            parse_long(_field(0)).alias("movie_id"),
            _field(1).alias("title"),
            _field(2).alias("genres"),
        ],
    )
    reason = (
        F.when(~F.col("_closed"), "unclosed_quote")
        .when(F.col("_n") != 3, "field_count")
        .when(F.col("movie_id").isNull(), "bad_movie_id")
    )
    return parsed.withColumn("reason", reason).drop("_closed", "_n")


def valid_rating_rows(parsed: DataFrame) -> DataFrame:
    """line_id, user_id, movie_id, rating, ts of the valid parsed rating lines."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "user_id", "movie_id", "rating", "ts")


def valid_movie_rows(parsed: DataFrame) -> DataFrame:
    """line_id, movie_id, title, genres of the valid parsed catalogue lines."""
    return parsed.where(F.col("reason").isNull()).select("line_id", "movie_id", "title", "genres")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """line_id, file_name, line_no, line, reason of the rejected lines."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")
