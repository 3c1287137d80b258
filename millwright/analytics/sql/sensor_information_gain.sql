-- The entropy of the label before and after splitting by each feature's deciles.
WITH binned AS (
    SELECT source_system, feature, label_binary,
           10 * (rank() OVER (series ORDER BY v) - 1) // count(*) OVER series AS bin
    FROM sensor_history UNPIVOT (v FOR feature IN (
        temperature_celsius, pressure_bar, rpm, vibration, current_amps, torque_nm, tool_wear_min))
    WHERE source_system IN ('AI4I', 'MetroPT3', 'Pump') AND label_binary IN (0, 1) AND isfinite(v)
    WINDOW series AS (PARTITION BY source_system, feature)
),
bins AS (SELECT source_system, feature, bin, count(*) AS n, entropy(label_binary) AS bits FROM binned GROUP BY ALL),
whole AS (
    SELECT source_system, feature, count(*) AS value_count, entropy(label_binary) AS label_entropy
    FROM binned GROUP BY ALL
)
SELECT source_system, feature, value_count, label_entropy, sum(n * bits) / value_count AS remaining_entropy,
       if(label_entropy - remaining_entropy < 1e-9, 0, label_entropy - remaining_entropy) AS information_gain
FROM whole JOIN bins USING (source_system, feature)
GROUP BY source_system, feature, value_count, label_entropy
