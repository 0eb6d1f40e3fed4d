WITH events AS (
    SELECT 'police' AS dataset, offence_id AS event_id, address, neighborhood, latitude, longitude FROM offences
    UNION ALL
    SELECT 'fire', call_number, address, neighborhood, latitude, longitude FROM fire_calls
    QUALIFY row_number() OVER (PARTITION BY call_number ORDER BY updated_timestamp DESC, unit_id) = 1
    UNION ALL
    SELECT 'request', unique_key, address, neighborhood, latitude, longitude FROM current_requests
),
located AS (
    -- DuckDB's upper case maps one letter to one, where Unicode's turns a sharp s into two.
    SELECT dataset, event_id, nullif(neighborhood, '') AS area,
           nullif(trim(regexp_replace(upper(replace(address, 'ß', 'SS')), ' +', ' ', 'g'), ' '), '') AS place,
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
                THEN [latitude, longitude] END AS spot
    FROM events
),
areas AS (
    SELECT place, area AS listed_area FROM located WHERE area IS NOT NULL GROUP BY place, area
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, area) = 1
),
spots AS (
    SELECT place, spot AS listed_spot FROM located WHERE spot IS NOT NULL GROUP BY place, spot
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, spot) = 1
)
SELECT dataset, event_id, place, coalesce(area, listed_area) AS neighborhood,
       coalesce(spot, listed_spot)[1] AS latitude, coalesce(spot, listed_spot)[2] AS longitude,
       CASE WHEN area NOTNULL THEN 'own' WHEN listed_area NOTNULL THEN 'directory' ELSE 'none' END AS neighborhood_source,
       CASE WHEN spot NOTNULL THEN 'own' WHEN listed_spot NOTNULL THEN 'directory' ELSE 'none' END AS position_source
FROM located LEFT JOIN areas USING (place) LEFT JOIN spots USING (place)
