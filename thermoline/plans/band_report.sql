SELECT sensor_id, count(*) AS n FROM readings WHERE temp > 70 AND temp < 100 GROUP BY sensor_id ORDER BY sensor_id
