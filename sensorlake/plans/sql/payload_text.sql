-- Each record's value bytes read as UTF-8 text.
SELECT "partition", "offset", decode(value) AS message FROM sensor_messages
