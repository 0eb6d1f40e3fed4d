SELECT neighborhood, year(created)::INT AS year,
       (row_number() OVER (PARTITION BY neighborhood, year ORDER BY count(*) DESC, category NULLS LAST))::INT
           AS position,
       category, count(*) AS requests,
       (sum(count(*)) OVER (PARTITION BY neighborhood, year))::BIGINT AS total_requests,
       100 * count(*) / total_requests AS share_pct
FROM dated_requests
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood, year, category
QUALIFY position <= 5
