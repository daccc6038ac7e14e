-- Reference result in DuckDB SQL over the tables registered as views.
WITH valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
)
SELECT movie_id, count(*) AS rating_count, sum(rating) AS total_rating, sum(rating) / count(*) AS average_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id
