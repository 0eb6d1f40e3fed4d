SELECT address, (row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, category))::INT AS position,
       category, count(*) AS offences,
       (sum(count(*)) OVER (PARTITION BY address))::BIGINT AS address_offences,
       100 * count(*) / address_offences AS share_pct
FROM offences
WHERE address <> '' AND category IS NOT NULL
GROUP BY address, category
QUALIFY position <= 3
