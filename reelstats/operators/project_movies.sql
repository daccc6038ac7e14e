-- Reference result in DuckDB SQL over the tables registered as views.
WITH vm AS (SELECT map(list(label), list(code)) AS lookup FROM genre_vocab)
SELECT m.movie_id, coalesce(m.title, '') AS title,
       list_transform(
         CASE WHEN coalesce(m.genres, '') = '' THEN ['']
              WHEN rtrim(m.genres, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(m.genres, '|'), '|') END,
         lambda x: coalesce(map_extract_value(vm.lookup, x), 'NoGenreListed')
       ) AS genres
FROM movies m, vm
