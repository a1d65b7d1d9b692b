-- One row per sale id. DuckDB sorts nulls last in either direction.
SELECT *, count(*) OVER (PARTITION BY sale_id) AS source_rows
FROM fact_vehicle_sales
QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY sale_date DESC, sale_price_usd DESC, dealer_id DESC, vin DESC, oem_brand DESC,
             segment DESC, model DESC, units DESC, vehicle_cost_usd DESC, finance_attached DESC,
             salesperson_id DESC, days_to_deliver DESC
) = 1
