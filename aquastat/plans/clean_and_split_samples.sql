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
), s0 AS (SELECT * FROM typed WHERE score IS NOT NULL),
f1 AS (SELECT quantile_cont(ammonia, 0.25) AS q1, quantile_cont(ammonia, 0.75) AS q3 FROM s0),
s1 AS (SELECT s0.* FROM s0, f1 WHERE ammonia BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f2 AS (SELECT quantile_cont(bod, 0.25) AS q1, quantile_cont(bod, 0.75) AS q3 FROM s1),
s2 AS (SELECT s1.* FROM s1, f2 WHERE bod BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f3 AS (SELECT quantile_cont(dissolved_oxygen, 0.25) AS q1, quantile_cont(dissolved_oxygen, 0.75) AS q3 FROM s2),
s3 AS (SELECT s2.* FROM s2, f3 WHERE dissolved_oxygen BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f4 AS (SELECT quantile_cont(orthophosphate, 0.25) AS q1, quantile_cont(orthophosphate, 0.75) AS q3 FROM s3),
s4 AS (SELECT s3.* FROM s3, f4 WHERE orthophosphate BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f5 AS (SELECT quantile_cont(ph, 0.25) AS q1, quantile_cont(ph, 0.75) AS q3 FROM s4),
s5 AS (SELECT s4.* FROM s4, f5 WHERE ph BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f6 AS (SELECT quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3 FROM s5),
s6 AS (SELECT s5.* FROM s5, f6 WHERE temperature BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f7 AS (SELECT quantile_cont(nitrogen, 0.25) AS q1, quantile_cont(nitrogen, 0.75) AS q3 FROM s6),
s7 AS (SELECT s6.* FROM s6, f7 WHERE nitrogen BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f8 AS (SELECT quantile_cont(nitrate, 0.25) AS q1, quantile_cont(nitrate, 0.75) AS q3 FROM s7),
s8 AS (SELECT s7.* FROM s7, f8 WHERE nitrate BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
, r AS (SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) - 1 AS pos, count(*) OVER () AS n FROM s8),
t AS (SELECT *, ceil(0.1 * n) AS nt FROM r)
SELECT row_id, CASE WHEN pos < nt THEN 'test' WHEN pos < nt + ceil(0.1 * (n - nt)) THEN 'val' ELSE 'train' END AS split FROM t
