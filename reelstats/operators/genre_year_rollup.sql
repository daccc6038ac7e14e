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
exploded AS (
  SELECT r.user_id, c.movie_id, c.title, c.genre, r.rating, r.ts
  FROM valid r JOIN codes c ON c.movie_id = r.movie_id
),
dec AS (SELECT genre, rating, CAST(floor((CASE WHEN regexp_matches(trim(title, ' 	
'), '^(?s:.*)\((\d{4})(-\d{4})?\)$') THEN CAST(regexp_extract(trim(title, ' 	
'), '\((\d{4})(-\d{4})?\)$', 1) AS INTEGER) END) / 10) * 10 AS INTEGER) AS decade FROM exploded)
SELECT 'genre_decade' AS level, genre, decade, count(*) AS rating_count, avg(rating) AS average_rating
FROM dec WHERE decade IS NOT NULL GROUP BY genre, decade
UNION ALL
SELECT 'genre', genre, NULL, count(*), avg(rating) FROM dec GROUP BY genre
UNION ALL
SELECT 'total', NULL, NULL, count(*), avg(rating) FROM dec
