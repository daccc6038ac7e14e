"""How far a genre's mean rating depends on who happened to rate.

The raters are drawn anew many times, as many as there are and with
replacement, and each genre's mean is taken again. How often a redraw takes a
user is a Poisson number of mean 1, fixed by the user's id and the redraw. So
users are drawn independently, wherever their rows lie, and a task that runs
again draws the same ones. A task sends one row per redraw, however many users
it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.genres import GENRE_CODES
from reelstats.operators.users import user_genre_totals

REDRAWS = 2000
# Users whose draws are held in memory at once.
BLOCK_USERS = 1000
# How often a user is drawn, by 16 random bits.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([exp(-1) / factorial(k) for k in range(9)]) * 65536, np.arange(65536), side="right"
).astype(np.float64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers that look random, one for each ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def times_drawn(user_ids: np.ndarray, redraws: int) -> np.ndarray:
    """How often each redraw takes each user: one row per user, one column per redraw."""
    steps = np.arange(1, -(-redraws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = _mixed(_mixed(user_ids.astype(np.uint64))[:, None] + steps).view(np.uint16)
    return _TIMES_DRAWN[bits[:, :redraws]]


def redraw_totals(users: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Rating count ``n`` and sum ``s`` per redraw and genre, from users (user_id, n_<code>, s_<code>)."""
    columns = [f"{part}_{code}" for code in GENRE_CODES for part in "ns"]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((redraws, len(columns)))
        for batch in batches:
            user_ids = batch["user_id"].to_numpy()
            held = np.stack([batch[c].to_numpy().astype(np.float64) for c in columns], axis=1)
            for i in range(0, len(user_ids), BLOCK_USERS):
                totals += times_drawn(user_ids[i : i + BLOCK_USERS], redraws).T @ held[i : i + BLOCK_USERS]
        yield pa.RecordBatch.from_arrays([pa.array(range(redraws), pa.int32()), *map(pa.array, totals.T)], ["redraw", *columns])

    drawn = users.select("user_id", *columns).mapInArrow(draw, ", ".join(["redraw int", *[f"{c} double" for c in columns]]))
    summed = drawn.groupBy("redraw").agg(*[F.sum(c).alias(c) for c in columns])
    per_genre = [F.struct(F.lit(c).alias("genre"), F.col(f"n_{c}").alias("n"), F.col(f"s_{c}").alias("s")) for c in GENRE_CODES]
    return summed.select("redraw", F.inline(F.array(*per_genre))).where("n > 0")


def users_by_genre(movies: DataFrame, ratings: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per user with exploded ratings: their count ``n_<code>`` and sum ``s_<code>`` for every genre."""
    totals = user_genre_totals(movies, ratings, vocab)
    return totals.groupBy("user_id").agg(
        *[F.sum(F.when(F.col("genre") == c, F.col(part)).otherwise(0)).alias(f"{part}_{c}") for c in GENRE_CODES for part in "ns"]
    )


def genre_ranking_confidence(users: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Each genre's mean with the range that 95% of redraws give, and how often it leads.

    ``users`` is a stored table of :func:`users_by_genre`. Output: genre,
    rating_count, average_rating, low, high, top_share. Of genres with equal
    means the lowest code leads. ``low`` and ``high`` leave out redraws without
    a rating of the genre.
    """
    sums = users.agg(*[F.sum(f"{part}_{c}").alias(f"{part}_{c}") for c in GENRE_CODES for part in "ns"])
    per_genre = [F.struct(F.lit(c).alias("genre"), F.col(f"n_{c}").alias("rating_count"), F.col(f"s_{c}").alias("_s")) for c in GENRE_CODES]
    stats = sums.select(F.inline(F.array(*per_genre))).where("rating_count > 0")
    # Rounded, as equal means may differ in their last digits by the order of summing.
    means = redraw_totals(users, redraws).select("redraw", "genre", F.round(F.col("s") / F.col("n"), 9).alias("_mean"))
    ranges = means.groupBy("genre").agg(F.percentile("_mean", F.array(F.lit(0.025), F.lit(0.975))).alias("_range"))
    leaders = means.groupBy("redraw").agg(F.min(F.struct((-F.col("_mean")).alias("_neg"), "genre")).alias("_lead"))
    led = leaders.groupBy(F.col("_lead.genre").alias("genre")).agg(F.count("*").alias("_led"))
    all_led = led.agg(F.sum("_led")).scalar()
    return stats.join(ranges, "genre", "left").join(led.withColumn("top_share", F.col("_led") / all_led), "genre", "left").select(
        "genre", "rating_count", (F.col("_s") / F.col("rating_count")).alias("average_rating"),
        F.col("_range")[0].alias("low"), F.col("_range")[1].alias("high"), F.coalesce("top_share", F.lit(0.0)).alias("top_share"),
    )
