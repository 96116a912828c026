SELECT to_timestamp(stime - ((stime % 300) + 300) % 300) AS window_start, count(*) AS flows,
  count(*) FILTER (WHERE label = 1) AS attacks, count(*) FILTER (WHERE label IS NULL) AS unlabelled,
  count(DISTINCT srcip) AS sources
FROM flow_records WHERE stime IS NOT NULL GROUP BY 1
