WITH streets AS (
    SELECT DISTINCT offence_id, is_theft, says_stolen,
           regexp_replace(trim(regexp_replace(piece, ' +', ' ', 'g'), ' '), '^[0-9]+ (BLOCK OF )?', '') AS street
    FROM (SELECT *, unnest(string_split(upper(address), '/')) AS piece FROM offences)
)
SELECT street, count(*) AS offences, count(*) FILTER (is_theft) AS thefts, count(*) FILTER (says_stolen) AS stolen,
       100 * thefts / count(*) AS theft_pct
FROM streets
WHERE street <> ''
GROUP BY street
