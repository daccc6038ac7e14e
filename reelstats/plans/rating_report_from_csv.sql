-- Reference result in DuckDB SQL over the tables registered as views.
WITH rl AS (
  SELECT line_id, file_name, line_no, line,
         regexp_full_match(line, '(?:[^",]|"(?:[^"]|"")*")*,(?:[^",]|"(?:[^"]|"")*")*,(?:[^",]|"(?:[^"]|"")*")*,(?:[^",]|"(?:[^"]|"")*")*') AS four,
         regexp_extract(line, '^((?:[^",]|"(?:[^"]|"")*")*),((?:[^",]|"(?:[^"]|"")*")*),((?:[^",]|"(?:[^"]|"")*")*),((?:[^",]|"(?:[^"]|"")*")*)$', ['a', 'b', 'c', 'd']) AS f
  FROM rating_lines WHERE line_no <> 0
),
rp AS (
  SELECT line_id, file_name, line_no, line, four,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.a, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'), '-?[0-9]+') THEN TRY_CAST(replace(regexp_replace(f.a, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.b, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'), '-?[0-9]+') THEN TRY_CAST(replace(regexp_replace(f.b, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.c, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(regexp_replace(f.c, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') AS DOUBLE)) THEN TRY_CAST(replace(regexp_replace(f.c, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.d, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'), '-?[0-9]+') THEN TRY_CAST(replace(regexp_replace(f.d, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') AS BIGINT) END AS ts
  FROM rl
),
rq AS (
  SELECT *, CASE WHEN NOT four THEN 'field_count' WHEN user_id IS NULL THEN 'bad_user_id'
                 WHEN movie_id IS NULL THEN 'bad_movie_id' WHEN rating IS NULL THEN 'bad_rating' END AS reason
  FROM rp
),
ml AS (
  SELECT line_id, file_name, line_no, line,
         (length(line) - length(replace(line, '"', ''))) % 2 = 0 AS closed,
         regexp_full_match(line, '(?:[^",]|"(?:[^"]|"")*")*,(?:[^",]|"(?:[^"]|"")*")*,(?:[^",]|"(?:[^"]|"")*")*') AS three,
         regexp_extract(line, '^((?:[^",]|"(?:[^"]|"")*")*),((?:[^",]|"(?:[^"]|"")*")*),((?:[^",]|"(?:[^"]|"")*")*)$', ['a', 'b', 'c']) AS f
  FROM movie_lines WHERE line_no <> 0
),
mp AS (
  SELECT line_id, file_name, line_no, line, closed, three,
         CASE WHEN regexp_full_match(replace(regexp_replace(f.a, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'), '-?[0-9]+') THEN TRY_CAST(replace(regexp_replace(f.a, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') AS BIGINT) END AS movie_id, replace(regexp_replace(f.b, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') AS title, replace(regexp_replace(f.c, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') AS genres
  FROM ml
),
mq AS (
  SELECT *, CASE WHEN NOT closed THEN 'unclosed_quote' WHEN NOT three THEN 'field_count'
                 WHEN movie_id IS NULL THEN 'bad_movie_id' END AS reason
  FROM mp
),
cat AS (SELECT movie_id, title, genres FROM mq WHERE reason IS NULL),
valid AS (SELECT user_id, movie_id, rating, ts FROM rq WHERE reason IS NULL),
tok AS (
  SELECT m.movie_id, coalesce(m.title, '') AS title, CAST(t.pos - 1 AS INTEGER) AS pos, t.label
  FROM cat m,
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
