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
fs AS (
  SELECT user_id, year(DATE '1970-01-01' + CAST(floor(min(ts) / 86400) AS INTEGER)) AS cohort_year
  FROM valid WHERE ts IS NOT NULL GROUP BY user_id
)
SELECT e.genre, CAST(fs.cohort_year AS INTEGER) AS cohort_year, count(*) AS rating_count, avg(e.rating) AS average_rating
FROM exploded e JOIN fs ON fs.user_id = e.user_id GROUP BY 1, 2
