-- Reference result in DuckDB SQL over the tables registered as views.
WITH valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
),
vm AS (SELECT map(list(label), list(code)) AS lookup FROM genre_vocab)
SELECT r.user_id, m.movie_id, coalesce(m.title, '') AS title,
       list_transform(
         CASE WHEN coalesce(m.genres, '') = '' THEN ['']
              WHEN rtrim(m.genres, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(m.genres, '|'), '|') END,
         lambda x: coalesce(map_extract_value(vm.lookup, x), 'NoGenreListed')
       ) AS genres,
       r.rating
FROM valid r JOIN movies m ON m.movie_id = r.movie_id, vm
