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
), scored AS (
  SELECT c.score_id, c.row_id, c.model, c.probs,
    list_position(c.probs, list_max(c.probs)) - 1 AS pred_idx,
    (['Excellent','Fair','Good','Marginal','Poor'])[list_position(c.probs, list_max(c.probs))] AS predicted_class,
    list_max(c.probs) AS confidence
  FROM class_scores c WHERE c.probs IS NOT NULL
)
, pred AS (
  SELECT s.*, t.category AS true_class, s.predicted_class = t.category AS correct,
         s.probs[list_position(['Excellent','Fair','Good','Marginal','Poor'], t.category)] AS p_true
  FROM scored s JOIN typed t ON t.row_id = s.row_id
  WHERE s.model = 'wqi_net_v2' AND t.region = 'china' AND t.category IS NOT NULL
)
, c AS (SELECT predicted_class AS class, count(*) AS n FROM pred GROUP BY 1)
SELECT k.class, coalesce(c.n, 0) AS n, CASE WHEN (SELECT count(*) FROM pred) > 0 THEN coalesce(c.n, 0) / (SELECT count(*) FROM pred) END AS share
FROM (SELECT * FROM (VALUES ('Excellent'), ('Fair'), ('Good'), ('Marginal'), ('Poor')) v(class)) k LEFT JOIN c USING (class)
WHERE k.class NOT IN (SELECT true_class FROM pred)
