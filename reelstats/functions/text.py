"""Text expressions for titles and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title ending in "(YYYY)" or "(YYYY-YYYY)": group 1 is the text before the
# parenthesis, group 2 the first (release) year.
TITLE_YEAR_PATTERN = r"(?s)^(.*)\((\d{4})(?:-\d{4})?\)$"

# Unicode white space (the characters Python's str.isspace accepts), so tags
# written with no-break or ideographic spaces normalise like ASCII ones.
_WS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def release_year(title: Column) -> Column:
    """Release year (int) of a title ending in ``(YYYY)`` or ``(YYYY-YYYY)``, else null."""
    trimmed = trim_ws(title)
    year = F.regexp_extract(trimmed, TITLE_YEAR_PATTERN, 2)
    return F.when(trimmed.rlike(TITLE_YEAR_PATTERN), year.cast("int"))


def clean_title(title: Column) -> Column:
    """Title without its trailing year, trimmed; the trimmed title if it has none."""
    trimmed = trim_ws(title)
    before = trim_ws(F.regexp_extract(trimmed, TITLE_YEAR_PATTERN, 1))
    return F.when(trimmed.rlike(TITLE_YEAR_PATTERN), before).otherwise(trimmed)


def normalize_tag(tag: Column) -> Column:
    """Trim, collapse inner white-space runs to one space and lower-case.

    Returns null when nothing is left, so callers can drop empty tags.
    """
    collapsed = F.regexp_replace(trim_ws(tag), rf"{_WS}+", " ")
    lowered = F.lower(collapsed)
    return F.when(lowered != "", lowered)
