WITH pl AS (
  SELECT shard, line_no, count(*) AS copies,
    max(CASE WHEN ends_with(line, chr(13)) THEN 1 ELSE 0 END) AS crlf,
    bool_or(CASE WHEN line_no = 1 THEN starts_with(
      CASE WHEN starts_with(regexp_replace(line, '\r$', ''), chr(65279)) THEN substr(regexp_replace(line, '\r$', ''), 2)
           ELSE regexp_replace(line, '\r$', '') END, 'srcip,sport,') END) AS header,
    bool_or(CASE WHEN line_no = 1 THEN starts_with(line, chr(65279)) END) AS bom
  FROM capture_lines GROUP BY shard, line_no
)
SELECT shard, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS lines, CAST(max(copies) AS BIGINT) AS deliveries,
  coalesce(bool_or(header), false) AS header, coalesce(bool_or(bom), false) AS bom, CAST(sum(crlf) AS BIGINT) AS crlf_lines
FROM pl GROUP BY shard
