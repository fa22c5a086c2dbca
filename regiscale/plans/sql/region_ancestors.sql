SELECT region_id, region_code, resolution,
    max(parent_id) FILTER (parent_level = 'NUTS0') AS nuts0_id,
    max(parent_id) FILTER (parent_level = 'NUTS1') AS nuts1_id,
    max(parent_id) FILTER (parent_level = 'NUTS2') AS nuts2_id,
    max(parent_id) FILTER (parent_level = 'NUTS3') AS nuts3_id
FROM places LEFT JOIN ancestors USING (region_id) GROUP BY ALL
