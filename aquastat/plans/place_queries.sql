SELECT station, trim(regexp_replace(regexp_replace(string_split(regexp_replace(station, '_[0-9]{3,}', '', 'g'), ',')[-1], '\([^)]*\)', '', 'g'), '\s+', ' ', 'g')) AS query_last, trim(regexp_replace(regexp_replace(regexp_replace(trim(CASE WHEN strpos(station, ',') > 0 THEN substr(station, strpos(station, ',') + 1) ELSE station END), '_[0-9]+$', ''), '[()_]', ' ', 'g'), '\s+', ' ', 'g')) AS query_first FROM (SELECT DISTINCT station FROM samples)
