SELECT agency_name, category, count(*) AS requests, count(hours) AS resolved, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT *, CASE WHEN closed_date >= created THEN (epoch_us(closed_date) - epoch_us(created)) / 3.6e9 END AS hours
    FROM dated_requests
)
GROUP BY agency_name, category
