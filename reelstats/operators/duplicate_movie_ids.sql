-- Reference result in DuckDB SQL over the tables registered as views.
SELECT movie_id, count(*) AS row_count,
       count(DISTINCT (coalesce(title, chr(0)) || chr(1) || coalesce(genres, chr(0)), title IS NULL, genres IS NULL)) AS versions
FROM movies GROUP BY movie_id HAVING count(*) >= 2
