-- Reference result in DuckDB SQL over the tables registered as views.
SELECT movie_id, title,
       CASE WHEN title IS NULL THEN NULL
            WHEN regexp_matches(trim(title, ' 	
'), '^(?s:.*)\((\d{4})(-\d{4})?\)$')
            THEN trim(regexp_extract(trim(title, ' 	
'), '^((?s:.*))\((\d{4})(-\d{4})?\)$', 1), ' 	
')
            ELSE trim(title, ' 	
') END AS clean_title,
       CASE WHEN regexp_matches(trim(title, ' 	
'), '^(?s:.*)\((\d{4})(-\d{4})?\)$') THEN CAST(regexp_extract(trim(title, ' 	
'), '\((\d{4})(-\d{4})?\)$', 1) AS INTEGER) END AS release_year
FROM movies
