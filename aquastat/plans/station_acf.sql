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
top AS (SELECT station, count(*) AS n FROM d GROUP BY station ORDER BY n DESC, station LIMIT 6),
z AS (
  SELECT d.station, t.n, row_number() OVER (PARTITION BY d.station ORDER BY d.obs_date, d.row_id) AS i,
         d.x - avg(d.x) OVER (PARTITION BY d.station) AS z
  FROM d JOIN top t USING (station)
),
ss AS (SELECT station, n, sum(z * z) AS ss FROM z GROUP BY station, n),
lags AS (SELECT station, n, ss, CAST(k AS INTEGER) AS lag FROM ss, range(0, 21) AS g(k) WHERE k < n),
prods AS (
  SELECT a.station, a.i - b.i AS lag, sum(a.z * b.z) AS s
  FROM z a JOIN z b ON a.station = b.station AND a.i - b.i BETWEEN 1 AND 20
  GROUP BY a.station, a.i - b.i
),
acf AS (
  SELECT l.station, l.lag, l.n,
         CASE WHEN l.ss > 0 THEN CASE WHEN l.lag = 0 THEN 1.0 ELSE coalesce(p.s, 0) / l.ss END END AS acf
  FROM lags l LEFT JOIN prods p ON p.station = l.station AND p.lag = l.lag
)
SELECT station, lag, n, acf,
       CASE WHEN lag = 0 THEN 0.0 ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END) OVER (PARTITION BY station ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM acf
