"""DuckDB reference query for the only job in `learning` with an exact expected result."""

DEMAND_PART_ENCODING = """
WITH known AS (
    SELECT part_name, (row_number() OVER (ORDER BY part_name) - 1)::INTEGER AS part_index
    FROM shipments WHERE part_name IS NOT NULL GROUP BY part_name
)
SELECT part_name, part_index IS NOT NULL AS is_known, part_index,
       (SELECT length(ltrim(bin(count(*)), '0'))::INTEGER FROM known) AS indicator_count,
       coalesce(array_to_string([n FOR n IN range(31) IF ((part_index + 1) >> n) % 2 = 1], ','), '')
           AS indicators_set
FROM (SELECT part_name FROM shipments UNION SELECT part_name FROM raw_shipments)
LEFT JOIN known USING (part_name)
WHERE part_name IS NOT NULL
"""
