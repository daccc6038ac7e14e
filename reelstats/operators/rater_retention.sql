-- Reference result in DuckDB SQL over the tables registered as views.
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS DATE) AS month
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating) AND ts IS NOT NULL
),
starts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN starts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
