SELECT hotel_id FROM (SELECT DISTINCT v.h AS hotel_id FROM rate_push_docs)
ORDER BY hotel_id ASC NULLS FIRST LIMIT 10
