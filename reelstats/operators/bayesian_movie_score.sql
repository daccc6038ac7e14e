-- Reference result in DuckDB SQL over the tables registered as views.
WITH valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
),
k AS (SELECT * FROM valid WHERE movie_id IN (SELECT movie_id FROM movies))
SELECT movie_id, count(*) AS rating_count, sum(rating) / count(*) AS average_rating,
       (25 * (SELECT avg(rating) FROM k) + sum(rating)) / (25 + count(*)) AS weighted_score
FROM k GROUP BY movie_id
