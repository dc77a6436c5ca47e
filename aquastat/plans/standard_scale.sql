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
), fit AS (SELECT avg(ammonia) AS m_ammonia, stddev_pop(ammonia) AS s_ammonia, avg(bod) AS m_bod, stddev_pop(bod) AS s_bod, avg(dissolved_oxygen) AS m_dissolved_oxygen, stddev_pop(dissolved_oxygen) AS s_dissolved_oxygen, avg(orthophosphate) AS m_orthophosphate, stddev_pop(orthophosphate) AS s_orthophosphate, avg(ph) AS m_ph, stddev_pop(ph) AS s_ph, avg(temperature) AS m_temperature, stddev_pop(temperature) AS s_temperature, avg(nitrogen) AS m_nitrogen, stddev_pop(nitrogen) AS s_nitrogen, avg(nitrate) AS m_nitrate, stddev_pop(nitrate) AS s_nitrate FROM typed WHERE obs_date < DATE '2018-01-01')
SELECT row_id, (ammonia - m_ammonia) / CASE WHEN s_ammonia = 0 OR s_ammonia IS NULL THEN 1 ELSE s_ammonia END AS ammonia, (bod - m_bod) / CASE WHEN s_bod = 0 OR s_bod IS NULL THEN 1 ELSE s_bod END AS bod, (dissolved_oxygen - m_dissolved_oxygen) / CASE WHEN s_dissolved_oxygen = 0 OR s_dissolved_oxygen IS NULL THEN 1 ELSE s_dissolved_oxygen END AS dissolved_oxygen, (orthophosphate - m_orthophosphate) / CASE WHEN s_orthophosphate = 0 OR s_orthophosphate IS NULL THEN 1 ELSE s_orthophosphate END AS orthophosphate, (ph - m_ph) / CASE WHEN s_ph = 0 OR s_ph IS NULL THEN 1 ELSE s_ph END AS ph, (temperature - m_temperature) / CASE WHEN s_temperature = 0 OR s_temperature IS NULL THEN 1 ELSE s_temperature END AS temperature, (nitrogen - m_nitrogen) / CASE WHEN s_nitrogen = 0 OR s_nitrogen IS NULL THEN 1 ELSE s_nitrogen END AS nitrogen, (nitrate - m_nitrate) / CASE WHEN s_nitrate = 0 OR s_nitrate IS NULL THEN 1 ELSE s_nitrate END AS nitrate
FROM typed, fit
