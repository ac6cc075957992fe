"""Reference SQL for the split queries that involve no randomness."""

GATEWAY_LINKED_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT sensor_id, gateway_id FROM readings WHERE sensor_id IS NOT NULL),
reach(sensor_id, other) AS (
    SELECT sensor_id, sensor_id FROM uses
    UNION
    SELECT b.sensor_id, other
    FROM reach JOIN uses a USING (sensor_id) JOIN uses b USING (gateway_id)
    WHERE other < b.sensor_id),
members AS (SELECT sensor_id, min(other) AS group_id FROM reach GROUP BY sensor_id),
totals AS (
    SELECT group_id, count(DISTINCT sensor_id) AS n_sensors,
        count(DISTINCT gateway_id) AS n_gateways, count(*) AS n_rows
    FROM readings JOIN members USING (sensor_id) GROUP BY group_id)
SELECT * FROM members JOIN totals USING (group_id)
"""
