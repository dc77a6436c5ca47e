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
, v AS (SELECT waterbody_type, score AS value FROM typed WHERE score IS NOT NULL AND waterbody_type IS NOT NULL),
b AS (
  SELECT waterbody_type, count(*) AS n_all,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY waterbody_type
),
bw AS (SELECT *, (hi - lo) / 40 AS w FROM b),
p AS (
  SELECT v.*, bw.lo, bw.w, least(greatest(floor((v.value - bw.lo) / bw.w) + 1, 1), 40) AS b0 FROM v JOIN bw USING (waterbody_type)
),
p2 AS (
  SELECT *, CASE WHEN b0 > 1 AND value < lo + (b0 - 1) * w THEN b0 - 1
                 WHEN b0 < 40 AND value >= lo + b0 * w THEN b0 + 1 ELSE b0 END AS bin FROM p
),
c AS (SELECT waterbody_type, bin, count(*) AS cnt FROM p2 GROUP BY waterbody_type, bin),
grid AS (SELECT bw.*, CAST(k AS BIGINT) AS bin FROM bw, range(1, 40 + 1) AS r(k)),
o AS (
  SELECT grid.waterbody_type, CAST(grid.bin AS INTEGER) AS bin, grid.lo + (grid.bin - 1) * grid.w AS lower,
         grid.lo + grid.bin * grid.w AS upper, coalesce(c.cnt, 0) AS n_bin, grid.n_all, grid.w
  FROM grid LEFT JOIN c ON grid.waterbody_type = c.waterbody_type AND grid.bin = c.bin
)
SELECT waterbody_type, bin, lower, upper, n_bin, n_bin * 1.0 / (n_all * w) AS density FROM o
