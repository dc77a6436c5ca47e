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
, sup AS (SELECT true_class AS label, count(*) AS support, count(*) FILTER (WHERE correct) AS tp FROM pred GROUP BY 1),
pc AS (SELECT predicted_class AS label, count(*) AS pc FROM pred GROUP BY 1),
per AS (
  SELECT s.label, s.support, s.tp, coalesce(pc.pc, 0) AS pc,
         CASE WHEN (coalesce(pc.pc, 0)) > 0 THEN (s.tp) / (coalesce(pc.pc, 0)) ELSE 0.0 END AS precision, CASE WHEN (s.support) > 0 THEN (s.tp) / (s.support) ELSE 0.0 END AS recall
  FROM sup s LEFT JOIN pc USING (label)
),
per2 AS (SELECT *, CASE WHEN (precision + recall) > 0 THEN (2 * precision * recall) / (precision + recall) ELSE 0.0 END AS f1 FROM per),
tot AS (
  SELECT sum(tp) AS tp, sum(pc) AS pc, sum(support) AS sup, avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
         sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1 * support) AS wf FROM per2
),
micro AS (SELECT CASE WHEN (pc) > 0 THEN (tp) / (pc) ELSE 0.0 END AS p, CASE WHEN (sup) > 0 THEN (tp) / (sup) ELSE 0.0 END AS r, sup FROM tot)
SELECT label, precision, recall, f1, support FROM per2
UNION ALL SELECT 'micro avg', p, r, CASE WHEN (p + r) > 0 THEN (2 * p * r) / (p + r) ELSE 0.0 END, sup FROM micro WHERE sup IS NOT NULL
UNION ALL SELECT 'macro avg', mp, mr, mf, sup FROM tot WHERE sup IS NOT NULL
UNION ALL SELECT 'weighted avg', CASE WHEN (sup) > 0 THEN (wp) / (sup) ELSE 0.0 END, CASE WHEN (sup) > 0 THEN (wr) / (sup) ELSE 0.0 END, CASE WHEN (sup) > 0 THEN (wf) / (sup) ELSE 0.0 END, sup FROM tot WHERE sup IS NOT NULL
