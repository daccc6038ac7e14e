-- Reference result in DuckDB SQL over the tables registered as views.
WITH nt AS (
  SELECT user_id, movie_id, nullif(lower(regexp_replace(trim(regexp_replace(tag, '\s+', ' ', 'g')), '\s+', ' ', 'g')), '') AS tag
  FROM tags
)
SELECT movie_id, tag, count(*) AS tag_count, count(DISTINCT user_id) AS user_count
FROM nt WHERE tag IS NOT NULL GROUP BY 1, 2
