-- Each message with its payload if that is a JSON object, else null.
SELECT * EXCLUDE (parsed), if(json_type(parsed) = 'OBJECT', parsed, NULL) AS payload
FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS parsed FROM order_messages)
