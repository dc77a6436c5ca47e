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
)
, long AS (SELECT * FROM (SELECT category, ammonia, bod, dissolved_oxygen, orthophosphate, ph, temperature, nitrogen, nitrate FROM typed WHERE region = 'ireland' AND category IS NOT NULL) UNPIVOT (value FOR measurement IN (ammonia, bod, dissolved_oxygen, orthophosphate, ph, temperature, nitrogen, nitrate)) WHERE value IS NOT NULL),
s AS (
  SELECT category, measurement, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
         min(value) AS mn, max(value) AS mx, median(value) AS med
  FROM long GROUP BY category, measurement HAVING count(*) >= 2
),
g AS (SELECT s.*, CAST(k AS INTEGER) AS point, mn + (k - 1) * (mx - mn) / 99 AS x FROM s, range(1, 101) AS r(k)),
d AS (
  SELECT g.category, g.measurement, g.point, sum(exp(-pow((g.x - l.value) / g.h, 2) / 2)) AS sm
  FROM g JOIN long l USING (category, measurement) WHERE g.h > 0 GROUP BY g.category, g.measurement, g.point
)
SELECT g.category, g.measurement, g.point, g.x,
       CASE WHEN g.h > 0 THEN d.sm / g.n / (g.h * sqrt(2 * pi())) END AS density,
       g.med AS median, g.mn AS min, g.mx AS max
FROM g LEFT JOIN d USING (category, measurement, point)
