"""Column expressions over document texts, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The maximal runs of other characters than ASCII white space, in order; none for null."""
    return F.array_remove(F.split(whole_text(text), WHITE_SPACE + "+"), "")
