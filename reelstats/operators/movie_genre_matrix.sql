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
)
SELECT m.movie_id,
       CAST(coalesce(max(CASE WHEN c.genre = 'Action' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Action",
       CAST(coalesce(max(CASE WHEN c.genre = 'Adventure' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Adventure",
       CAST(coalesce(max(CASE WHEN c.genre = 'Animation' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Animation",
       CAST(coalesce(max(CASE WHEN c.genre = 'Children' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Children",
       CAST(coalesce(max(CASE WHEN c.genre = 'Comedy' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Comedy",
       CAST(coalesce(max(CASE WHEN c.genre = 'Crime' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Crime",
       CAST(coalesce(max(CASE WHEN c.genre = 'Documentary' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Documentary",
       CAST(coalesce(max(CASE WHEN c.genre = 'Drama' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Drama",
       CAST(coalesce(max(CASE WHEN c.genre = 'Fantasy' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Fantasy",
       CAST(coalesce(max(CASE WHEN c.genre = 'FilmNoir' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "FilmNoir",
       CAST(coalesce(max(CASE WHEN c.genre = 'Horror' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Horror",
       CAST(coalesce(max(CASE WHEN c.genre = 'IMAX' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "IMAX",
       CAST(coalesce(max(CASE WHEN c.genre = 'Musical' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Musical",
       CAST(coalesce(max(CASE WHEN c.genre = 'Mystery' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Mystery",
       CAST(coalesce(max(CASE WHEN c.genre = 'Romance' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Romance",
       CAST(coalesce(max(CASE WHEN c.genre = 'SciFi' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "SciFi",
       CAST(coalesce(max(CASE WHEN c.genre = 'Thriller' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Thriller",
       CAST(coalesce(max(CASE WHEN c.genre = 'War' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "War",
       CAST(coalesce(max(CASE WHEN c.genre = 'Western' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "Western",
       CAST(coalesce(max(CASE WHEN c.genre = 'NoGenreListed' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "NoGenreListed"
FROM (SELECT DISTINCT movie_id FROM movies) m LEFT JOIN codes c ON c.movie_id = m.movie_id
GROUP BY m.movie_id
