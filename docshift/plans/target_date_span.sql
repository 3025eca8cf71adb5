SELECT min(stay_date) AS min_date, max(stay_date) AS max_date, CAST(count(DISTINCT stay_date) AS BIGINT) AS unique_dates FROM rate_changes
