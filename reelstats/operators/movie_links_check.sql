-- Reference result in DuckDB SQL over the tables registered as views.
WITH shared AS (SELECT tmdb_id FROM links WHERE tmdb_id IS NOT NULL GROUP BY tmdb_id HAVING count(DISTINCT movie_id) > 1)
SELECT m.movie_id, l.movie_id IS NOT NULL AS has_link, l.imdb_id, l.tmdb_id,
       coalesce(l.tmdb_id IN (SELECT tmdb_id FROM shared), false) AS tmdb_shared
FROM (SELECT DISTINCT movie_id FROM movies) m LEFT JOIN links l ON l.movie_id = m.movie_id
