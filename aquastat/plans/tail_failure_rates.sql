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
, long AS (SELECT * FROM (SELECT row_id, ammonia, bod, dissolved_oxygen, orthophosphate, ph, temperature, nitrogen, nitrate FROM typed) UNPIVOT (value FOR measurement IN (ammonia, bod, dissolved_oxygen, orthophosphate, ph, temperature, nitrogen, nitrate))),
q AS (
  SELECT measurement,
         CASE WHEN measurement IN ('dissolved_oxygen', 'ph') THEN 'below' ELSE 'above' END AS direction,
         CASE WHEN measurement IN ('dissolved_oxygen', 'ph') THEN quantile_cont(value, 0.05) ELSE quantile_cont(value, 0.95) END AS threshold
  FROM long WHERE value IS NOT NULL GROUP BY measurement
),
f AS (
  SELECT q.measurement, q.direction, q.threshold,
         100.0 * (SELECT count(*) FROM long l WHERE l.measurement = q.measurement AND
                  CASE WHEN q.direction = 'below' THEN l.value < q.threshold ELSE l.value > q.threshold END)
               / (SELECT count(*) FROM typed) AS failure_pct
  FROM q
)
SELECT measurement, direction, threshold, failure_pct,
       CAST(row_number() OVER (ORDER BY failure_pct DESC NULLS LAST, measurement) AS INTEGER) AS "order"
FROM f
