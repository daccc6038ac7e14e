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
ranked AS (
  SELECT genre, rating, row_number() OVER (PARTITION BY genre ORDER BY rating) - 1 AS pos,
         count(*) OVER (PARTITION BY genre) AS n
  FROM exploded
)
SELECT genre, n AS rating_count,
       max(CASE WHEN pos = greatest((1 * n + 3) // 4 - 1, 0) THEN rating END) AS p25,
       max(CASE WHEN pos = greatest((1 * n + 1) // 2 - 1, 0) THEN rating END) AS p50,
       max(CASE WHEN pos = greatest((3 * n + 3) // 4 - 1, 0) THEN rating END) AS p75,
       max(CASE WHEN pos = greatest((9 * n + 9) // 10 - 1, 0) THEN rating END) AS p90
FROM ranked GROUP BY genre, n
