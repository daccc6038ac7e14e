-- Reference result in DuckDB SQL over the tables registered as views.
WITH tok AS (
  SELECT m.movie_id, coalesce(m.title, '') AS title, CAST(t.pos - 1 AS INTEGER) AS pos, t.label
  FROM movies m,
       unnest(CASE WHEN coalesce(m.genres, '') = '' THEN ['']
                   WHEN rtrim(m.genres, '|') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(m.genres, '|'), '|') END) WITH ORDINALITY AS t(label, pos)
)
SELECT DISTINCT label FROM tok
