-- Contract columns against the text export: missing, extra, or how many non-null values fail to convert.
WITH b AS (
  SELECT 'hotel_id' AS column_name, CAST(count(*) FILTER (WHERE hotel_id IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'hotel_id') WHEN 'date' THEN (regexp_full_match(trim(hotel_id), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(hotel_id), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(hotel_id), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(hotel_id) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(hotel_id), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(hotel_id), '[+-]?\d+') AND TRY_CAST(trim(hotel_id) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(hotel_id), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(hotel_id)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(hotel_id), 2, length(trim(hotel_id)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'hotel_id'), 2147483647)) WHEN 'string' THEN length(trim(hotel_id)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'hotel_id'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'stay_date' AS column_name, CAST(count(*) FILTER (WHERE stay_date IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'stay_date') WHEN 'date' THEN (regexp_full_match(trim(stay_date), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(stay_date), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(stay_date), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(stay_date) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(stay_date), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(stay_date), '[+-]?\d+') AND TRY_CAST(trim(stay_date) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(stay_date), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(stay_date)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(stay_date), 2, length(trim(stay_date)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'stay_date'), 2147483647)) WHEN 'string' THEN length(trim(stay_date)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'stay_date'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'rate_push_transaction_id' AS column_name, CAST(count(*) FILTER (WHERE rate_push_transaction_id IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'rate_push_transaction_id') WHEN 'date' THEN (regexp_full_match(trim(rate_push_transaction_id), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(rate_push_transaction_id), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(rate_push_transaction_id), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(rate_push_transaction_id) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(rate_push_transaction_id), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(rate_push_transaction_id), '[+-]?\d+') AND TRY_CAST(trim(rate_push_transaction_id) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(rate_push_transaction_id), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(rate_push_transaction_id)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(rate_push_transaction_id), 2, length(trim(rate_push_transaction_id)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'rate_push_transaction_id'), 2147483647)) WHEN 'string' THEN length(trim(rate_push_transaction_id)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'rate_push_transaction_id'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'modified_timestamp' AS column_name, CAST(count(*) FILTER (WHERE modified_timestamp IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'modified_timestamp') WHEN 'date' THEN (regexp_full_match(trim(modified_timestamp), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(modified_timestamp), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(modified_timestamp), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(modified_timestamp) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(modified_timestamp), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(modified_timestamp), '[+-]?\d+') AND TRY_CAST(trim(modified_timestamp) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(modified_timestamp), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(modified_timestamp)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(modified_timestamp), 2, length(trim(modified_timestamp)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'modified_timestamp'), 2147483647)) WHEN 'string' THEN length(trim(modified_timestamp)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'modified_timestamp'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'manually_published_by' AS column_name, CAST(count(*) FILTER (WHERE manually_published_by IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'manually_published_by') WHEN 'date' THEN (regexp_full_match(trim(manually_published_by), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(manually_published_by), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(manually_published_by), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(manually_published_by) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(manually_published_by), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(manually_published_by), '[+-]?\d+') AND TRY_CAST(trim(manually_published_by) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(manually_published_by), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(manually_published_by)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(manually_published_by), 2, length(trim(manually_published_by)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'manually_published_by'), 2147483647)) WHEN 'string' THEN length(trim(manually_published_by)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'manually_published_by'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'rate_publish_reason' AS column_name, CAST(count(*) FILTER (WHERE rate_publish_reason IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'rate_publish_reason') WHEN 'date' THEN (regexp_full_match(trim(rate_publish_reason), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(rate_publish_reason), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(rate_publish_reason), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(rate_publish_reason) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(rate_publish_reason), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(rate_publish_reason), '[+-]?\d+') AND TRY_CAST(trim(rate_publish_reason) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(rate_publish_reason), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(rate_publish_reason)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(rate_publish_reason), 2, length(trim(rate_publish_reason)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'rate_publish_reason'), 2147483647)) WHEN 'string' THEN length(trim(rate_publish_reason)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'rate_publish_reason'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'target_id' AS column_name, CAST(count(*) FILTER (WHERE target_id IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'target_id') WHEN 'date' THEN (regexp_full_match(trim(target_id), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(target_id), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(target_id), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(target_id) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(target_id), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(target_id), '[+-]?\d+') AND TRY_CAST(trim(target_id) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(target_id), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(target_id)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(target_id), 2, length(trim(target_id)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'target_id'), 2147483647)) WHEN 'string' THEN length(trim(target_id)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'target_id'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'rate_codes' AS column_name, CAST(count(*) FILTER (WHERE rate_codes IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'rate_codes') WHEN 'date' THEN (regexp_full_match(trim(rate_codes), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(rate_codes), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(rate_codes), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(rate_codes) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(rate_codes), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(rate_codes), '[+-]?\d+') AND TRY_CAST(trim(rate_codes) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(rate_codes), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(rate_codes)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(rate_codes), 2, length(trim(rate_codes)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'rate_codes'), 2147483647)) WHEN 'string' THEN length(trim(rate_codes)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'rate_codes'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'room_type_id' AS column_name, CAST(count(*) FILTER (WHERE room_type_id IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'room_type_id') WHEN 'date' THEN (regexp_full_match(trim(room_type_id), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(room_type_id), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(room_type_id), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(room_type_id) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(room_type_id), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(room_type_id), '[+-]?\d+') AND TRY_CAST(trim(room_type_id) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(room_type_id), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(room_type_id)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(room_type_id), 2, length(trim(room_type_id)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'room_type_id'), 2147483647)) WHEN 'string' THEN length(trim(room_type_id)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'room_type_id'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'prev_published_rate' AS column_name, CAST(count(*) FILTER (WHERE prev_published_rate IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'prev_published_rate') WHEN 'date' THEN (regexp_full_match(trim(prev_published_rate), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(prev_published_rate), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(prev_published_rate), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(prev_published_rate) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(prev_published_rate), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(prev_published_rate), '[+-]?\d+') AND TRY_CAST(trim(prev_published_rate) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(prev_published_rate), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(prev_published_rate)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(prev_published_rate), 2, length(trim(prev_published_rate)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'prev_published_rate'), 2147483647)) WHEN 'string' THEN length(trim(prev_published_rate)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'prev_published_rate'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'prev_published_rate_sent' AS column_name, CAST(count(*) FILTER (WHERE prev_published_rate_sent IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'prev_published_rate_sent') WHEN 'date' THEN (regexp_full_match(trim(prev_published_rate_sent), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(prev_published_rate_sent), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(prev_published_rate_sent), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(prev_published_rate_sent) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(prev_published_rate_sent), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(prev_published_rate_sent), '[+-]?\d+') AND TRY_CAST(trim(prev_published_rate_sent) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(prev_published_rate_sent), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(prev_published_rate_sent)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(prev_published_rate_sent), 2, length(trim(prev_published_rate_sent)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'prev_published_rate_sent'), 2147483647)) WHEN 'string' THEN length(trim(prev_published_rate_sent)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'prev_published_rate_sent'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'new_published_rate' AS column_name, CAST(count(*) FILTER (WHERE new_published_rate IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'new_published_rate') WHEN 'date' THEN (regexp_full_match(trim(new_published_rate), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(new_published_rate), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(new_published_rate), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(new_published_rate) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(new_published_rate), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(new_published_rate), '[+-]?\d+') AND TRY_CAST(trim(new_published_rate) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(new_published_rate), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(new_published_rate)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(new_published_rate), 2, length(trim(new_published_rate)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'new_published_rate'), 2147483647)) WHEN 'string' THEN length(trim(new_published_rate)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'new_published_rate'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'new_published_rate_sent' AS column_name, CAST(count(*) FILTER (WHERE new_published_rate_sent IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'new_published_rate_sent') WHEN 'date' THEN (regexp_full_match(trim(new_published_rate_sent), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(new_published_rate_sent), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(new_published_rate_sent), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(new_published_rate_sent) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(new_published_rate_sent), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(new_published_rate_sent), '[+-]?\d+') AND TRY_CAST(trim(new_published_rate_sent) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(new_published_rate_sent), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(new_published_rate_sent)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(new_published_rate_sent), 2, length(trim(new_published_rate_sent)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'new_published_rate_sent'), 2147483647)) WHEN 'string' THEN length(trim(new_published_rate_sent)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'new_published_rate_sent'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'hotel_currency_code' AS column_name, CAST(count(*) FILTER (WHERE hotel_currency_code IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'hotel_currency_code') WHEN 'date' THEN (regexp_full_match(trim(hotel_currency_code), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(hotel_currency_code), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(hotel_currency_code), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(hotel_currency_code) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(hotel_currency_code), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(hotel_currency_code), '[+-]?\d+') AND TRY_CAST(trim(hotel_currency_code) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(hotel_currency_code), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(hotel_currency_code)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(hotel_currency_code), 2, length(trim(hotel_currency_code)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'hotel_currency_code'), 2147483647)) WHEN 'string' THEN length(trim(hotel_currency_code)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'hotel_currency_code'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'rate_sent_currency_code' AS column_name, CAST(count(*) FILTER (WHERE rate_sent_currency_code IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'rate_sent_currency_code') WHEN 'date' THEN (regexp_full_match(trim(rate_sent_currency_code), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(rate_sent_currency_code), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(rate_sent_currency_code), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(rate_sent_currency_code) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(rate_sent_currency_code), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(rate_sent_currency_code), '[+-]?\d+') AND TRY_CAST(trim(rate_sent_currency_code) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(rate_sent_currency_code), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(rate_sent_currency_code)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(rate_sent_currency_code), 2, length(trim(rate_sent_currency_code)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'rate_sent_currency_code'), 2147483647)) WHEN 'string' THEN length(trim(rate_sent_currency_code)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'rate_sent_currency_code'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'optimization_time' AS column_name, CAST(count(*) FILTER (WHERE optimization_time IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'optimization_time') WHEN 'date' THEN (regexp_full_match(trim(optimization_time), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(optimization_time), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(optimization_time), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(optimization_time) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(optimization_time), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(optimization_time), '[+-]?\d+') AND TRY_CAST(trim(optimization_time) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(optimization_time), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(optimization_time)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(optimization_time), 2, length(trim(optimization_time)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'optimization_time'), 2147483647)) WHEN 'string' THEN length(trim(optimization_time)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'optimization_time'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
  UNION ALL
  SELECT 'legacy_channel' AS column_name, CAST(count(*) FILTER (WHERE legacy_channel IS NOT NULL AND NOT coalesce(CASE (SELECT spark_type FROM table_contract WHERE column_name = 'legacy_channel') WHEN 'date' THEN (regexp_full_match(trim(legacy_channel), '\d{4}-\d{2}-\d{2}') AND try_strptime(trim(legacy_channel), '%Y-%m-%d') IS NOT NULL) WHEN 'timestamp' THEN (regexp_full_match(trim(legacy_channel), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') AND TRY_CAST(trim(legacy_channel) AS TIMESTAMPTZ) IS NOT NULL) WHEN 'double' THEN regexp_full_match(trim(legacy_channel), '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)') WHEN 'bigint' THEN (regexp_full_match(trim(legacy_channel), '[+-]?\d+') AND TRY_CAST(trim(legacy_channel) AS BIGINT) IS NOT NULL) WHEN 'array<string>' THEN (regexp_full_match(trim(legacy_channel), '\{.*\}') AND coalesce(list_max(list_transform(CASE WHEN length(trim(legacy_channel)) <= 2 THEN CAST([] AS VARCHAR[]) ELSE string_split(substr(trim(legacy_channel), 2, length(trim(legacy_channel)) - 2), ',') END, lambda e: length(e))), 0) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'legacy_channel'), 2147483647)) WHEN 'string' THEN length(trim(legacy_channel)) <= coalesce((SELECT max_length FROM table_contract WHERE column_name = 'legacy_channel'), 2147483647) END, true)) AS BIGINT) AS bad FROM rate_change_export
)
SELECT column_name, status, bad_values FROM (
  SELECT c.ordinal AS pos, c.column_name,
         CASE WHEN b.column_name IS NULL THEN 'missing' WHEN b.bad > 0 THEN 'bad_values' ELSE 'ok' END AS status,
         CASE WHEN b.column_name IS NULL THEN NULL ELSE b.bad END AS bad_values
  FROM table_contract c LEFT JOIN b ON b.column_name = c.column_name
  WHERE NOT c.is_generated
  UNION ALL
  SELECT 1000, b.column_name, 'extra', CAST(NULL AS BIGINT) FROM b
  WHERE b.column_name NOT IN (SELECT column_name FROM table_contract)
)
ORDER BY pos
