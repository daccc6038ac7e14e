-- Reference result in DuckDB SQL over the tables registered as views.
WITH t AS (SELECT DISTINCT trim(title, ' 	
') AS title, movie_id FROM movies WHERE title IS NOT NULL)
SELECT title, count(*) AS movie_count, list_sort(list(movie_id)) AS movie_ids
FROM t GROUP BY title HAVING count(*) >= 2
