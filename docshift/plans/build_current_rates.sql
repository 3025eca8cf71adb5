-- The latest change of every rate; of several at one instant the one with the greatest id.
SELECT hotel_id, stay_date, target_id, room_type_id, id, new_published_rate, hotel_currency_code, modified_timestamp
FROM rate_changes
WHERE hotel_id IS NOT NULL AND stay_date IS NOT NULL AND target_id IS NOT NULL AND room_type_id IS NOT NULL
  AND modified_timestamp IS NOT NULL AND new_published_rate IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY hotel_id, stay_date, target_id, room_type_id ORDER BY modified_timestamp DESC, id DESC
) = 1
