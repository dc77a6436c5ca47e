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
  WHERE s.model = 'wqi_net_v2' AND t.region = 'ireland' AND t.category IS NOT NULL
)
, v AS (SELECT true_class, correct, confidence AS value FROM pred WHERE true_class IN ('Fair', 'Marginal', 'Poor')),
b AS (
  SELECT true_class, correct, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v WHERE value IS NOT NULL GROUP BY 1, 2
),
bw AS (SELECT *, (hi - lo) / 20 AS w FROM b),
p AS (SELECT v.*, bw.lo, bw.w, least(greatest(floor((v.value - bw.lo) / bw.w) + 1, 1), 20) AS b0 FROM v JOIN bw USING (true_class, correct)),
p2 AS (SELECT *, CASE WHEN b0 > 1 AND value < lo + (b0 - 1) * w THEN b0 - 1 WHEN b0 < 20 AND value >= lo + b0 * w THEN b0 + 1 ELSE b0 END AS bin FROM p),
c AS (SELECT true_class, correct, bin, count(*) AS cnt FROM p2 GROUP BY 1, 2, 3),
grid AS (SELECT bw.*, CAST(k AS BIGINT) AS bin FROM bw, range(1, 21) AS r(k))
SELECT g.true_class, g.correct, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper, coalesce(c.cnt, 0) AS n
FROM grid g LEFT JOIN c ON c.true_class = g.true_class AND c.correct = g.correct AND c.bin = g.bin
