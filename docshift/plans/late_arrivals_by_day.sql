WITH d AS (
  SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day,
         epoch_us(arrived_at) - epoch_us(v.a) AS delay_us
  FROM rate_push_docs WHERE v.a IS NOT NULL)
SELECT arrival_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS late_rows,
       max(delay_us) / 1000000.0 AS max_delay_seconds
FROM d GROUP BY arrival_day
