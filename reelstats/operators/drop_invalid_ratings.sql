-- Reference result in DuckDB SQL over the tables registered as views.
WITH valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
)
SELECT user_id, movie_id, rating, ts FROM valid
