WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, flow_id ORDER BY scored_at DESC, verdict_id DESC) AS n FROM verdicts
), flagged AS (
    SELECT run_id, srcip, dstip, stime, latest."Label" AS truth
    FROM latest JOIN flow_records USING (flow_id) WHERE n = 1 AND prediction = 1 AND stime IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN stime - lag(stime) OVER (PARTITION BY run_id, srcip ORDER BY stime) <= 300 THEN 0 ELSE 1 END AS begins
    FROM flagged
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY run_id, srcip ORDER BY stime, begins DESC ROWS UNBOUNDED PRECEDING) AS incident
    FROM marked
)
SELECT run_id, srcip, make_timestamp(min(stime) * 1000000) AS started, make_timestamp(max(stime) * 1000000) AS ended,
    count(*) AS flows, count(DISTINCT dstip) AS targets, count(*) FILTER (truth = 1) AS true_attacks
FROM numbered GROUP BY run_id, srcip, incident
