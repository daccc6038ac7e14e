-- Reference result in DuckDB SQL over the tables registered as views.
WITH valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
)
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS user_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
