WITH scores AS (SELECT DISTINCT * FROM feature_scores WHERE model_stage = 'all_features'),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature_index ASC) AS INTEGER) AS rank
  FROM scores
)
SELECT feature, num_trees, count(*) AS runs, avg(importance) AS mean_importance,
  stddev_samp(importance) AS stddev_importance, min(rank) AS best_rank, max(rank) AS worst_rank
FROM ranked GROUP BY feature, num_trees
