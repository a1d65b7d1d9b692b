-- Centre, spread and correlations of clean orders' totals per service type.
SELECT service_type, count(*) AS order_count, avg(total_usd) AS mean_total_usd,
       median(total_usd) AS median_total_usd, stddev_samp(total_usd) AS stddev_total_usd,
       nullif(corr(total_usd, labor_hours), CAST('NaN' AS DOUBLE)) AS hours_correlation,
       nullif(corr(total_usd, parts_cost_usd), CAST('NaN' AS DOUBLE)) AS parts_correlation
FROM fact_service_orders
WHERE csi_score BETWEEN 1 AND 5
  AND round(total_usd * 100) = round(parts_cost_usd * 100) + round(labor_cost_usd * 100)
GROUP BY service_type
