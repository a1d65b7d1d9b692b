-- The ten dealer ids with the highest valid revenue.
WITH dealers AS (
    SELECT dealer_id, sum(CAST(sale_price_usd AS DECIMAL(18, 2))) AS revenue
    FROM fact_vehicle_sales
    WHERE dealer_id <> 99999 AND sale_price_usd > 0
    GROUP BY dealer_id
)
SELECT dealer_id,
       CAST(revenue AS DOUBLE) AS revenue_usd,
       CAST(row_number() OVER (ORDER BY revenue DESC, dealer_id) AS INT) AS revenue_rank
FROM dealers
QUALIFY revenue_rank <= 10
