-- Reference result in DuckDB SQL over the tables registered as views.
WITH RECURSIVE ids AS (SELECT DISTINCT movie_id FROM movies),
titles AS (
  SELECT movie_id, regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title
  FROM movies
),
keys AS (
  SELECT movie_id, 't' || title AS k FROM titles WHERE regexp_matches(title, '\([0-9]{4}(-[0-9]{4})?\)$')
  UNION
  SELECT movie_id, 'i' || imdb_id FROM links SEMI JOIN ids USING (movie_id) WHERE imdb_id IS NOT NULL
  UNION
  SELECT movie_id, 'm' || tmdb_id FROM links SEMI JOIN ids USING (movie_id) WHERE tmdb_id IS NOT NULL
),
pairs AS (SELECT DISTINCT x.movie_id AS a, y.movie_id AS b FROM keys x JOIN keys y USING (k) WHERE x.movie_id <> y.movie_id),
reached AS (
  SELECT a AS movie_id, b AS other FROM pairs
  UNION
  SELECT r.movie_id, p.b FROM reached r JOIN pairs p ON p.a = r.other
),
films AS (
  SELECT i.movie_id, least(i.movie_id, coalesce(min(r.other), i.movie_id)) AS film_id
  FROM ids i LEFT JOIN reached r USING (movie_id) GROUP BY i.movie_id
),
stats AS (
  SELECT film_id, count(*) AS n, sum(rating) AS s
  FROM ratings JOIN films USING (movie_id)
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating) GROUP BY film_id
)
SELECT movie_id, film_id, coalesce(n, 0) AS rating_count, s / n AS average_rating FROM films LEFT JOIN stats USING (film_id)
