-- Reference result in DuckDB SQL over the tables registered as views.
WITH nt AS (
  SELECT user_id, movie_id, nullif(lower(regexp_replace(trim(regexp_replace(tag, '\s+', ' ', 'g')), '\s+', ' ', 'g')), '') AS tag
  FROM tags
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
sets AS (SELECT DISTINCT movie_id, genre FROM codes)
SELECT genre, rank, tag, tag_count FROM (
  SELECT genre, tag, count(*) AS tag_count,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, tag) AS BIGINT) AS rank
  FROM nt JOIN sets USING (movie_id) WHERE tag IS NOT NULL GROUP BY genre, tag
) WHERE rank <= 5
