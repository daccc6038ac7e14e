-- Reference result in DuckDB SQL over the tables registered as views.
WITH valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
),
tok AS (
  SELECT m.movie_id, coalesce(m.title, '') AS title, CAST(t.pos - 1 AS INTEGER) AS pos, t.label
  FROM movies m,
       unnest(CASE WHEN coalesce(m.genres, '') = '' THEN ['']
                   WHEN rtrim(m.genres, '|') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(m.genres, '|'), '|') END) WITH ORDINALITY AS t(label, pos)
),
codes AS (
  SELECT tok.movie_id, tok.title, tok.pos, tok.label, coalesce(v.code, 'NoGenreListed') AS genre
  FROM tok LEFT JOIN genre_vocab v ON v.label = tok.label
),
sets AS (SELECT DISTINCT movie_id, genre FROM codes),
pm AS (
  SELECT movie_id, count(*) AS rating_count, avg(rating) AS average_rating
  FROM valid WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY movie_id HAVING count(*) >= 20
)
SELECT genre, rank, movie_id, rating_count, average_rating FROM (
  SELECT s.genre, s.movie_id, pm.rating_count, pm.average_rating,
         CAST(row_number() OVER (PARTITION BY s.genre ORDER BY pm.average_rating DESC, pm.rating_count DESC, s.movie_id) AS BIGINT) AS rank
  FROM sets s JOIN pm ON pm.movie_id = s.movie_id) WHERE rank <= 10
