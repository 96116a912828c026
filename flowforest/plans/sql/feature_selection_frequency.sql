WITH scores AS (SELECT DISTINCT * FROM feature_scores WHERE model_stage = 'all_features'),
ranked AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature_index ASC) AS INTEGER) AS rank,
    feature_index, feature, importance
  FROM scores
)
SELECT feature, count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE rank <= 20) AS top20_runs,
  avg(importance) AS mean_importance, avg(rank) AS mean_rank
FROM ranked GROUP BY feature
