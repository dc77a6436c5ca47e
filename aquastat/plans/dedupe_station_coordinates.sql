WITH coords_typed AS (
  SELECT line_no, station, waterbody_type, query, CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude FROM site_coords
),
located AS (
  SELECT station, line_no, latitude, longitude, waterbody_type FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY line_no) AS r
    FROM coords_typed WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE r = 1
)
SELECT station, line_no, latitude, longitude FROM located
