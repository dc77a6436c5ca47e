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
, v AS (SELECT station, score FROM typed WHERE score IS NOT NULL),
g AS (SELECT station, count(*) AS n, avg(score) AS m, var_samp(score) AS var FROM v GROUP BY station),
p AS (SELECT count(*) AS n_stations, avg(CASE WHEN n >= 2 THEN var END) AS within_variance, var_samp(m) AS between_variance FROM g),
t AS (SELECT count(*) AS n_rows, var_samp(score) AS total_variance FROM v),
r AS (
  SELECT n_rows, n_stations, total_variance, within_variance, between_variance,
         CASE WHEN between_variance + within_variance <> 0 THEN between_variance / (between_variance + within_variance) END AS icc
  FROM t, p
)
SELECT *, CASE WHEN icc > 0.3 THEN 'high' WHEN icc > 0.1 THEN 'moderate' ELSE 'low' END AS verdict FROM r
