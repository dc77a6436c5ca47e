WITH coords_typed AS (
  SELECT line_no, station, waterbody_type, query, CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude FROM site_coords
),
located AS (
  SELECT station, line_no, latitude, longitude, waterbody_type FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY line_no) AS r
    FROM coords_typed WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE r = 1
), best AS (
  SELECT nm, country_code, latitude AS p_lat, longitude AS p_lon FROM (
    SELECT lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS nm, country_code, latitude, longitude,
           row_number() OVER (PARTITION BY lower(trim(regexp_replace(name, '\s+', ' ', 'g'))), country_code ORDER BY CASE WHEN feature_class = 'H' THEN 0 ELSE 1 END, place_id) AS r
    FROM places) WHERE r = 1
)
, kept AS (
  SELECT line_no, station, trim(regexp_replace(regexp_replace(regexp_replace(trim(CASE WHEN strpos(station, ',') > 0 THEN substr(station, strpos(station, ',') + 1) ELSE station END), '_[0-9]+$', ''), '[()_]', ' ', 'g'), '\s+', ' ', 'g')) AS query, latitude, longitude, 'kept' AS source FROM coords_typed WHERE latitude IS NOT NULL
),
pend AS (SELECT line_no, station, trim(regexp_replace(regexp_replace(regexp_replace(trim(CASE WHEN strpos(station, ',') > 0 THEN substr(station, strpos(station, ',') + 1) ELSE station END), '_[0-9]+$', ''), '[()_]', ' ', 'g'), '\s+', ' ', 'g')) AS query FROM coords_typed WHERE latitude IS NULL)
SELECT * FROM kept
UNION ALL
SELECT p.line_no, p.station, p.query, b.p_lat, b.p_lon, CASE WHEN b.p_lat IS NOT NULL THEN 'lookup' END
FROM pend p LEFT JOIN best b ON b.nm = lower(trim(regexp_replace(p.query, '\s+', ' ', 'g'))) AND b.country_code = 'IE'
