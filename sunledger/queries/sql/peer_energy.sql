WITH activity AS (
    SELECT plant_id, source_key, count(*) FILTER (ac_power > 0) AS producing
    FROM generation
    GROUP BY plant_id, source_key
),
paired AS (
    SELECT
        gap.* EXCLUDE (gap_seconds),
        (
            SELECT other.source_key
            FROM activity AS other
            WHERE other.plant_id = gap.plant_id AND other.source_key <> gap.source_key
            ORDER BY producing DESC, other.source_key
            LIMIT 1
        ) AS peer_source_key
    FROM counter_across_long_gaps AS gap
)
SELECT
    paired.*,
    count(peer.date_time) AS peer_readings,
    round(sum(peer.ac_power / 4)::DECIMAL(38, 7), 0)::DOUBLE AS peer_energy_kwh
FROM paired
LEFT JOIN generation AS peer
    ON peer.plant_id = paired.plant_id
    AND peer.source_key = peer_source_key
    AND peer.date_time > gap_start
    AND peer.date_time < gap_end
GROUP BY ALL
