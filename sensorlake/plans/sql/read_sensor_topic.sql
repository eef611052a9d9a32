-- Every record of the topic as stored.
SELECT * FROM sensor_messages
