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
), fit AS (SELECT min(ammonia) AS a_ammonia, max(ammonia) AS b_ammonia, min(bod) AS a_bod, max(bod) AS b_bod, min(dissolved_oxygen) AS a_dissolved_oxygen, max(dissolved_oxygen) AS b_dissolved_oxygen, min(orthophosphate) AS a_orthophosphate, max(orthophosphate) AS b_orthophosphate, min(ph) AS a_ph, max(ph) AS b_ph, min(temperature) AS a_temperature, max(temperature) AS b_temperature, min(nitrogen) AS a_nitrogen, max(nitrogen) AS b_nitrogen, min(nitrate) AS a_nitrate, max(nitrate) AS b_nitrate, min(score) AS a_score, max(score) AS b_score FROM typed WHERE obs_date < DATE '2018-01-01')
SELECT row_id, (ammonia - a_ammonia) / CASE WHEN b_ammonia = a_ammonia OR b_ammonia IS NULL THEN 1 ELSE b_ammonia - a_ammonia END AS ammonia, (bod - a_bod) / CASE WHEN b_bod = a_bod OR b_bod IS NULL THEN 1 ELSE b_bod - a_bod END AS bod, (dissolved_oxygen - a_dissolved_oxygen) / CASE WHEN b_dissolved_oxygen = a_dissolved_oxygen OR b_dissolved_oxygen IS NULL THEN 1 ELSE b_dissolved_oxygen - a_dissolved_oxygen END AS dissolved_oxygen, (orthophosphate - a_orthophosphate) / CASE WHEN b_orthophosphate = a_orthophosphate OR b_orthophosphate IS NULL THEN 1 ELSE b_orthophosphate - a_orthophosphate END AS orthophosphate, (ph - a_ph) / CASE WHEN b_ph = a_ph OR b_ph IS NULL THEN 1 ELSE b_ph - a_ph END AS ph, (temperature - a_temperature) / CASE WHEN b_temperature = a_temperature OR b_temperature IS NULL THEN 1 ELSE b_temperature - a_temperature END AS temperature, (nitrogen - a_nitrogen) / CASE WHEN b_nitrogen = a_nitrogen OR b_nitrogen IS NULL THEN 1 ELSE b_nitrogen - a_nitrogen END AS nitrogen, (nitrate - a_nitrate) / CASE WHEN b_nitrate = a_nitrate OR b_nitrate IS NULL THEN 1 ELSE b_nitrate - a_nitrate END AS nitrate, (score - a_score) / CASE WHEN b_score = a_score OR b_score IS NULL THEN 1 ELSE b_score - a_score END AS score,
       (score - a_score) / CASE WHEN b_score = a_score OR b_score IS NULL THEN 1 ELSE b_score - a_score END * CASE WHEN b_score = a_score OR b_score IS NULL THEN 1 ELSE b_score - a_score END + a_score AS score_back
FROM typed, fit
