-- One record per topic position.
SELECT DISTINCT * FROM sensor_messages
