-- Reference result in DuckDB SQL over the tables registered as views.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
    count(*) FILTER (WHERE movie_id IS NULL) AS null_movie_id,
    count(*) FILTER (WHERE rating IS NULL) AS null_rating,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE rating IS NOT NULL AND NOT isfinite(rating)) AS non_finite_rating,
    count(*) FILTER (WHERE isfinite(rating) AND (rating < 0.5 OR rating > 5.0)) AS out_of_range_rating,
    count(*) FILTER (WHERE isfinite(rating) AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 <> floor(rating * 2)) AS off_step_rating,
    count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) AS orphan_movie
  FROM ratings),
rep AS (SELECT coalesce(sum(n - 1), 0) AS exact_repeat FROM (SELECT count(*) AS n FROM ratings GROUP BY user_id, movie_id, rating, ts))
SELECT * FROM (
  UNPIVOT (SELECT c.*, CAST(rep.exact_repeat AS BIGINT) AS exact_repeat FROM c, rep)
  ON COLUMNS(*) INTO NAME "check" VALUE row_count)
