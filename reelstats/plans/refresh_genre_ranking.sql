-- Reference result in DuckDB SQL over the tables registered as views.
WITH ml AS (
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
dr AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM mq WHERE reason IS NULL) WHERE rn = 1
),
valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
),
rl AS (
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
allrows AS (
  SELECT user_id, movie_id, rating, ts, 0 AS is_drop FROM valid
  UNION ALL
  SELECT user_id, movie_id, rating, ts, 1 FROM rq WHERE reason IS NULL
),
firsts AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title ASC NULLS LAST, genres ASC NULLS LAST) AS rn FROM movies) WHERE rn = 1
),
catalogues AS (
  SELECT 'old' AS state, movie_id, genres FROM firsts
  UNION ALL
  SELECT 'new', movie_id, genres FROM dr
  UNION ALL
  SELECT 'new', movie_id, genres FROM firsts WHERE movie_id NOT IN (SELECT movie_id FROM dr)
),
current AS (
  SELECT 'new' AS state, user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, is_drop DESC, rating DESC) AS rn FROM allrows) WHERE rn = 1
  UNION ALL
  SELECT 'old', user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn FROM valid) WHERE rn = 1
),
codes AS (
  SELECT m.state, m.movie_id, coalesce(v.code, 'NoGenreListed') AS genre
  FROM (SELECT state, movie_id,
               unnest(CASE WHEN coalesce(genres, '') = '' THEN [''] WHEN rtrim(genres, '|') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(genres, '|'), '|') END) AS label FROM catalogues) m
  LEFT JOIN genre_vocab v ON v.label = m.label
),
stats AS (
  SELECT state, genre, count(*) AS n, sum(rating) / count(*) AS average FROM current JOIN codes USING (state, movie_id) GROUP BY state, genre
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY average DESC, genre) AS place FROM stats)
SELECT genre,
       coalesce(any_value(n) FILTER (state = 'old'), 0) AS old_count, any_value(average) FILTER (state = 'old') AS old_average, any_value(place) FILTER (state = 'old') AS old_rank,
       coalesce(any_value(n) FILTER (state = 'new'), 0) AS new_count, any_value(average) FILTER (state = 'new') AS new_average, any_value(place) FILTER (state = 'new') AS new_rank
FROM ranked GROUP BY genre
