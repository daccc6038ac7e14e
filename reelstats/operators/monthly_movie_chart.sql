-- Reference result in DuckDB SQL over the tables registered as views.
WITH counts AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS DATE) AS month, movie_id, count(*) AS rating_count
  FROM ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating) AND ts IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)
  GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY rating_count DESC, movie_id) AS rank FROM counts)
SELECT r.month, r.rank, r.movie_id, r.rating_count, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.movie_id = r.movie_id AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)
WHERE r.rank <= 10
