-- typed: delivered sample lines with day-first dates, NaN as null and
-- normalised waterbody types and classes.
WITH typed AS (
  SELECT row_id, station,
    CASE lower(trim(waterbody_type)) WHEN 'river' THEN 'River' WHEN 'lake' THEN 'Lake' WHEN 'coastal' THEN 'Coastal' WHEN 'transitional' THEN 'Transitional' END AS waterbody_type,
    waterbody_type AS raw_waterbody_type,
    CAST(coalesce(try_strptime(sample_date, '%d-%m-%Y'), try_strptime(sample_date, '%d/%m/%Y'), try_strptime(sample_date, '%Y-%m-%d')) AS DATE) AS obs_date,
    CASE WHEN isnan(ammonia) THEN NULL ELSE ammonia END AS ammonia,
    CASE WHEN isnan(bod) THEN NULL ELSE bod END AS bod,
    CASE WHEN isnan(dissolved_oxygen) THEN NULL ELSE dissolved_oxygen END AS dissolved_oxygen,
    CASE WHEN isnan(orthophosphate) THEN NULL ELSE orthophosphate END AS orthophosphate,
    CASE WHEN isnan(ph) THEN NULL ELSE ph END AS ph,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(nitrogen) THEN NULL ELSE nitrogen END AS nitrogen,
    CASE WHEN isnan(nitrate) THEN NULL ELSE nitrate END AS nitrate,
    CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
    CASE lower(trim(category)) WHEN 'excellent' THEN 'Excellent' WHEN 'good' THEN 'Good' WHEN 'fair' THEN 'Fair' WHEN 'marginal' THEN 'Marginal' WHEN 'poor' THEN 'Poor' END AS category,
    region, loaded_at
  FROM samples
), coords_typed AS (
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
, cat AS (
  SELECT station, count(*) AS n_lines,
         arg_min(raw_waterbody_type, CASE WHEN raw_waterbody_type IS NOT NULL THEN row_id END) AS waterbody_type,
         min(region) AS region, trim(regexp_replace(regexp_replace(string_split(regexp_replace(station, '_[0-9]{3,}', '', 'g'), ',')[-1], '\([^)]*\)', '', 'g'), '\s+', ' ', 'g')) AS query
  FROM typed GROUP BY station HAVING count(*) >= 20
),
seed AS (
  SELECT station, arg_min(latitude, entry_id) AS s_lat, arg_min(longitude, entry_id) AS s_lon
  FROM manual_coords WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY station
),
cc AS (SELECT * FROM (VALUES ('ireland', 'IE'), ('england', 'GB'), ('usa', 'US'), ('canada', 'CA'), ('china', 'CN')) v(region, code)),
j AS (
  SELECT c.*, l.latitude AS v_lat, l.longitude AS v_lon, s.s_lat, s.s_lon, b.p_lat, b.p_lon
  FROM cat c LEFT JOIN located l ON l.station = c.station LEFT JOIN seed s ON s.station = c.station
  LEFT JOIN cc ON cc.region = c.region
  LEFT JOIN best b ON b.nm = lower(trim(regexp_replace(c.query, '\s+', ' ', 'g'))) AND b.country_code = cc.code
)
SELECT station, n_lines, waterbody_type, query,
       CASE WHEN v_lat IS NOT NULL THEN v_lat WHEN s_lat IS NOT NULL THEN s_lat ELSE p_lat END AS latitude,
       CASE WHEN v_lat IS NOT NULL THEN v_lon WHEN s_lat IS NOT NULL THEN s_lon ELSE p_lon END AS longitude,
       CASE WHEN v_lat IS NOT NULL THEN 'previous' WHEN s_lat IS NOT NULL THEN 'seed' WHEN p_lat IS NOT NULL THEN 'lookup' END AS source
FROM j
