SELECT CAST(row_number() OVER (ORDER BY hotel_id ASC NULLS LAST, stay_date ASC NULLS LAST, id ASC) AS BIGINT) AS row_pos, *
FROM rate_changes
