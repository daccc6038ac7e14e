"""Genre label expressions.

A catalogue row stores its genres as one pipe-separated string such as
``Drama|Romance``. These helpers turn that string into ordered label tokens
with the catalogue's split rule, and conform labels to vocabulary codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code given to any label the vocabulary does not know, and its canonical label.
NO_GENRE_CODE = "NoGenreListed"
NO_GENRE_LABEL = "(no genres listed)"

# The twenty genre codes of the standard vocabulary, in vocabulary order.
# They name the columns of the wide movie-by-genre indicator table.
GENRE_CODES = (
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "FilmNoir", "Horror", "IMAX",
    "Musical", "Mystery", "Romance", "SciFi", "Thriller", "War", "Western",
    "NoGenreListed",
)


def genre_tokens(genres: Column) -> Column:
    """Raw label tokens of a pipe-separated genre string, as ``array<string>``.

    A null string reads as ''. Trailing pipes are dropped before splitting on
    every pipe, so ``'Romance|'`` gives ``[Romance]`` and inner empty tokens of
    ``'A||B'`` stay. A string made only of pipes gives no token, while ''
    gives one empty token. Tokens keep case and spaces.
    """
    text = F.coalesce(genres, F.lit(""))
    stripped = F.regexp_replace(text, r"\|+\z", "")
    return F.when((stripped == "") & (text != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\|", -1)
    )
