-- Rate of the latest earlier change of the same hotel, stay date, channel, room type and currency; 0.0 if none.
SELECT r.id, coalesce((
    SELECT p.new_published_rate FROM rate_changes p
    WHERE p.hotel_id = r.hotel_id AND p.stay_date = r.stay_date AND p.target_id = r.target_id AND p.room_type_id = r.room_type_id
      AND p.hotel_currency_code = r.hotel_currency_code AND p.new_published_rate IS NOT NULL
      AND p.modified_timestamp < r.modified_timestamp
    ORDER BY p.modified_timestamp DESC, p.id DESC LIMIT 1), 0.0) AS prev_published_rate
FROM rate_changes r
