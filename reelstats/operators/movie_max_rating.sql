-- Reference result in DuckDB SQL over the tables registered as views.
WITH valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
)
SELECT DISTINCT m.movie_id, coalesce(m.title, '') AS title, b.max_rating
FROM movies m JOIN (SELECT movie_id, max(rating) AS max_rating FROM valid GROUP BY movie_id) b ON b.movie_id = m.movie_id
WHERE m.movie_id = 1
