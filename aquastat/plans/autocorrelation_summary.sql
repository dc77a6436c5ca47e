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
, d AS (SELECT station, row_id, obs_date, score AS x FROM typed WHERE obs_date IS NOT NULL AND score IS NOT NULL),
l AS (SELECT station, x, lag(x) OVER (PARTITION BY station ORDER BY obs_date, row_id) AS px FROM d),
t AS (SELECT station FROM d GROUP BY station HAVING count(*) >= 30),
p AS (
  SELECT station, regr_sxy(x, px) AS sxy, regr_sxx(x, px) AS sxx, regr_syy(x, px) AS syy
  FROM l WHERE px IS NOT NULL GROUP BY station
),
r AS (SELECT p.sxy / sqrt(p.sxx * p.syy) AS lag1 FROM t JOIN p USING (station) WHERE p.sxx * p.syy > 0)
SELECT count(lag1) AS n_stations, avg(lag1) AS mean, median(lag1) AS median, stddev_pop(lag1) AS std_pop,
       100.0 * avg(CASE WHEN lag1 > 0.1 THEN 1.0 ELSE 0.0 END) AS pct_above
FROM r
