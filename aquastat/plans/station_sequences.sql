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
, u AS (
  SELECT row_id, station, obs_date, score, [ammonia, bod, dissolved_oxygen, orthophosphate, ph, temperature, nitrogen, nitrate] AS v
  FROM typed WHERE obs_date IS NOT NULL AND score IS NOT NULL AND ammonia IS NOT NULL AND bod IS NOT NULL AND dissolved_oxygen IS NOT NULL AND orthophosphate IS NOT NULL AND ph IS NOT NULL AND temperature IS NOT NULL AND nitrogen IS NOT NULL AND nitrate IS NOT NULL
),
w AS (
  SELECT row_id, station, score,
         lag(v, 3) OVER s AS v3, lag(v, 2) OVER s AS v2, lag(v, 1) OVER s AS v1, v,
         row_number() OVER s AS i
  FROM u WINDOW s AS (PARTITION BY station ORDER BY obs_date, row_id)
)
SELECT row_id AS end_row_id, station, [v3, v2, v1, v] AS features, score AS label FROM w WHERE i >= 4
