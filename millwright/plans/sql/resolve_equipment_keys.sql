-- Each registration with the key that its natural id resolves to.
WITH counted AS (
    SELECT *, (SELECT count(*) FROM sensor_history h WHERE h.equipment_key = e.equipment_key) AS own_facts
    FROM equipment_registry e
)
SELECT equipment_key, id_column, natural_id, min(equipment_key) OVER same_id AS resolved_key,
       count(*) OVER same_id AS registrations, own_facts, CAST(sum(own_facts) OVER same_id AS BIGINT) AS all_facts
FROM counted UNPIVOT (natural_id FOR id_column IN (machine_id, vehicle_id, compressor_id, pump_id))
WINDOW same_id AS (PARTITION BY id_column, natural_id)
