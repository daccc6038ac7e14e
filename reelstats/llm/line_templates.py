"""Removal of boilerplate lines by a tree of line templates.

The template of a line is the line with a wildcard for every run of digits.
Lines that differ only in numbers (dates, counters, addresses) share one, and
templates that recur in many different documents are dropped from all of them.

The other lines go down a tree: first by their number of words, then by their
leading words. Where nearly all templates of a leaf have the same word, that
word is fixed; all other places are variable fields, such as names. Lines of
a leaf with the same fixed words recur together if those words are most of the
line, which tells boilerplate from prose that only begins alike.

A line without a letter is never dropped: a row of numbers, a brace or a rule
has no text that could recur, and documents need it where it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.sources.workspace import stored

# Leading words that are levels of the tree; the words after them may vary.
DEPTH = 2
# Different texts a template must occur in to be dropped.
MIN_TEXTS = 5
# Share of a leaf's templates, in hundredths, that must have a word in its place to make it a fixed one.
FIXED = 90
WILDCARD = "<*>"
# White space inside a line.
BLANKS = r"[\x20\x09\x0B-\x0D]+"


def line_template(line: Column) -> Column:
    """The line with single blanks between its words and a wildcard for every run of digits."""
    plain = ~(line.rlike(r"[0-9\x09\x0B-\x0D]") | line.contains("  ") | line.startswith(" ") | line.endswith(" "))
    return F.when(plain, line).otherwise(F.trim(F.regexp_replace(F.regexp_replace(line, BLANKS, " "), "[0-9]++", WILDCARD)))


def template_leaf(template: Column, depth: int = DEPTH) -> Column:
    """The leaf of the tree that a template falls into (blanks between its words, leading words) as one hash."""
    blanks = F.length(template) - F.length(F.replace(template, F.lit(" "), F.lit("")))
    return F.xxhash64(blanks, F.substring_index(template, " ", depth))


def in_many_texts(lines: DataFrame, key: str, min_texts: int) -> DataFrame:
    """The values of ``key`` found in at least ``min_texts`` different texts."""
    return lines.select(key, "_text").distinct().groupBy(key).count().where(F.col("count") >= min_texts).select(key)


def shapes(templates: DataFrame) -> DataFrame:
    """Templates (leaf, path, _template) that are mostly fixed words of their leaf: path, shape (equal for equal fixed words)."""
    words = templates.select("leaf", "path", F.posexplode(F.split("_template", " ")).alias("place", "word"))
    sizes = templates.groupBy("leaf").agg(F.count("*").alias("templates"))
    fixed = (
        words.where(F.col("word").rlike(r"\p{L}"))
        .groupBy("leaf", "place", "word")
        .agg(F.count("*").alias("n"))
        .join(sizes, "leaf")
        .where(100 * F.col("n") >= FIXED * F.col("templates"))
        .select("leaf", "place", "word", F.lit(True).alias("fixed"))
    )
    return (
        words.join(fixed, ["leaf", "place", "word"], "left")
        .groupBy("leaf", "path")
        .agg(
            F.bit_xor(F.when(F.col("fixed"), F.xxhash64("place", "word"))).alias("_fixed"),
            F.count("fixed").alias("n_fixed"),
            F.max(F.when(F.col("fixed"), F.col("place"))).alias("last"),
            F.count("*").alias("n_words"),
        )
        .where((2 * F.col("n_fixed") > F.col("n_words")) & (F.col("last") >= DEPTH))
        .select("path", F.xxhash64("leaf", "_fixed").alias("shape"))
    )


def recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Lines of templates found in at least ``min_texts`` different texts: doc_id, _text (hash of the whole text), line (its number from 0).

    Exact copies of a document count as one text, so they do not turn its own
    lines into boilerplate.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.posexplode_outer(F.split("text", "\n")).alias("line", "_line"))
    templates = lines.where(F.col("_line").rlike(r"\p{L}")).select("doc_id", "_text", "line", line_template(F.col("_line")).alias("_template"))
    keyed = templates.withColumns({"path": F.xxhash64("_template"), "leaf": template_leaf(F.col("_template"))})
    # Stored because it is read several times: a few numbers a line instead of another pass over all texts.
    paths = stored(keyed.select("doc_id", "_text", "line", "path", "leaf"), "lines")
    common = stored(in_many_texts(paths, "path", min_texts), "templates")
    others = paths.join(common, "path", "left_anti")
    unsettled = others.join(in_many_texts(others, "leaf", min_texts), "leaf", "left_semi").select("path").distinct()
    varied = stored(keyed.join(unsettled, "path", "left_semi").select("leaf", "path", "_template").distinct(), "templates")
    shaped = stored(others.join(shapes(varied), "path").select("doc_id", "_text", "line", "shape"), "lines")
    return (
        paths.join(common, "path").select("doc_id", "_text", "line")
        .unionByName(shaped.join(in_many_texts(shaped, "shape", min_texts), "shape").select("doc_id", "_text", "line"))
    )


def drop_recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with those lines taken out of ``text``, and ``dropped_lines``, their number.

    A null text stays null. Rows that repeat an id and text lose the same
    lines, and different texts of one id are told apart; rows with a null id are left as they are. ``dropped_lines`` replaces
    a column of that name.
    """
    found = recurring_lines(docs, min_texts).groupBy("doc_id", "_text").agg(F.sort_array(F.collect_set("line")).alias("_lines"))
    # One flag per line up to the last dropped one, so that each line is looked up by its place.
    flags = F.transform(
        "_lines",
        lambda line, i: F.concat(
            F.array_repeat(F.lit(True), line - F.coalesce(F.get("_lines", i - 1), F.lit(-1)) - 1), F.array(F.lit(False))
        ),
    )
    listed = found.select(F.col("doc_id").alias("_id"), "_text", F.size("_lines").cast("long").alias("_dropped"), F.flatten(flags).alias("_stays"))
    columns = [c for c in docs.columns if c != "dropped_lines"]
    kept = F.filter(F.split("text", "\n"), lambda x, i: F.coalesce(F.get("_stays", i), F.lit(True)))
    return (
        docs.select(*columns)
        .join(listed, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_text")), "left")
        .withColumns(
            {
                "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
                "dropped_lines": F.coalesce("_dropped", F.lit(0)),
            }
        )
        .select(*columns, "dropped_lines")
    )
