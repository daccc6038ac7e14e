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
)
SELECT * FROM (SELECT 'top_genre' AS question, genre, CAST(NULL AS BIGINT) AS movie_id, CAST(NULL AS VARCHAR) AS title,
       sum(rating) / count(*) AS score, count(*) AS rating_count
FROM exploded GROUP BY genre
ORDER BY score DESC, genre LIMIT 1)
UNION ALL
SELECT 'top_movie' AS question, genre, movie_id, title, rating AS score, CAST(NULL AS BIGINT) AS rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, movie_id, title) AS rn
  FROM exploded WHERE rating > 0) WHERE rn = 1
