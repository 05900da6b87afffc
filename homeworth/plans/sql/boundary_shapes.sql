-- Every boundary as nested lists (polygon, ring, point, axis); null where it is unreadable.
WITH texts AS (
    SELECT 'zones' AS layer, locationid AS shape_id, wkt FROM zones
    UNION ALL SELECT 'census_sections', cusec::VARCHAR, wkt FROM census_sections
    UNION ALL SELECT 'official_areas', objectid::VARCHAR, wkt FROM official_areas
), bare AS (
    SELECT *, regexp_replace(regexp_replace(wkt, '^\s*POLYGON(.*)', '(\1)'), '^\s*MULTIPOLYGON', '') AS body FROM texts
), nested AS (
    SELECT layer, shape_id, TRY_CAST(
        translate(regexp_replace(body, '([-0-9.]+)\s+([-0-9.]+)', '(\1,\2)', 'g'), '()', '[]') AS DOUBLE[][][][]
    ) AS lists
    FROM bare
)
SELECT layer, shape_id,
       CASE WHEN list_bool_and([len(r) >= 4 AND r[1] = r[-1] FOR r IN flatten(lists)]) THEN lists END AS polygons
FROM nested
