-- Reference result in DuckDB SQL over the tables registered as views.
SELECT user_id, movie_id, rating, ts, count(*) AS copies FROM ratings GROUP BY ALL HAVING count(*) >= 2
