WITH municipalities AS (
    SELECT * FROM places JOIN ancestors USING (region_id) WHERE resolution = 'LAU' AND parent_level = 'NUTS1'
)
SELECT m.region_code, f.* FROM facts f JOIN municipalities m ON m.region_id = f.region_id
WHERE parent_code = (SELECT parent_code FROM municipalities GROUP BY ALL ORDER BY count(*) DESC, parent_code LIMIT 1)
