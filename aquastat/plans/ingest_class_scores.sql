WITH v AS (
  SELECT * FROM class_scores
  WHERE probs IS NOT NULL AND len(probs) = 5
    AND len(list_filter(probs, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)) = 0
    AND abs(list_sum(probs) - 1) <= 1e-5
)
SELECT score_id, row_id, model, (['Excellent','Fair','Good','Marginal','Poor'])[list_position(probs, list_max(probs))] AS predicted_class,
       list_max(probs) AS confidence, scored_at
FROM v
