SELECT v.verdict_id, v.run_id, v.flow_id, v.prediction, v."Label", f.srcip, f.dstip, f.proto, f.stime, f.attack_cat,
  f.flow_id IS NOT NULL AS found
FROM verdicts v LEFT JOIN flow_records f ON v.flow_id = f.flow_id
