-- Every order message rendered as a '(key,value)' record.
SELECT topic, "partition", "offset", '(' || coalesce(key, 'null') || ',' || coalesce(value, 'null') || ')' AS record
FROM order_messages
