-- Reference result in DuckDB SQL over the tables registered as views.
WITH tok AS (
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
sets AS (SELECT DISTINCT movie_id, genre FROM codes)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count
FROM sets a JOIN sets b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
