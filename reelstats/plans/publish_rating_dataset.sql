-- Reference result in DuckDB SQL over the tables registered as views.
WITH usable AS (
  SELECT user_id, movie_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    AND movie_id IN (SELECT movie_id FROM movies)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
),
users AS (SELECT user_id FROM usable GROUP BY user_id HAVING count(*) >= 20),
rated AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS average_rating FROM usable SEMI JOIN users USING (user_id) GROUP BY movie_id),
tagged AS (
  SELECT movie_id, count(*) AS tag_count FROM tags SEMI JOIN users USING (user_id)
  WHERE regexp_matches(tag, '[^\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  GROUP BY movie_id
),
named AS (
  SELECT movie_id, title, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1
)
SELECT movie_id, coalesce(title, '') AS title, coalesce(genres, '') AS genres, imdb_id, tmdb_id,
       coalesce(rating_count, 0) AS rating_count, average_rating, coalesce(tag_count, 0) AS tag_count
FROM named LEFT JOIN rated USING (movie_id) LEFT JOIN tagged USING (movie_id) LEFT JOIN links USING (movie_id)
WHERE rating_count > 0 OR tag_count > 0
