"""Test reports against hand-computed expected results."""

from datetime import date
from forecourt.plans.reports.customers import service_retention
from forecourt.sources.tables import DEALERS, ORDERS, SALES
from tests.helpers import make_df, collect_sorted_tuples


def make_single_dealer_source(spark, *sales: dict) -> dict:
    defaults = {"dealer_id": 1, "sale_price_usd": 1.0}
    return {
        DEALERS.name: make_df(
            spark, DEALERS, {"dealer_id": 1, "country": "A", "city": "Port"}
        ),
        SALES.name: make_df(spark, SALES, *(defaults | sale for sale in sales)),
    }


def test_service_retention_counts_visits_1_to_365_days_after_first_sale(spark):
    source = make_single_dealer_source(
        spark,
        {"vin": "v1", "sale_date": date(2023, 3, 1)},
        {"vin": "V1 ", "sale_date": date(2023, 9, 1)},
    )
    visit_dates = [
        date(2023, 3, 1),
        date(2023, 3, 2),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    visits = (
        {"vin": " V1", "order_date": day, "total_usd": 0.1} for day in visit_dates
    )
    source[ORDERS.name] = make_df(spark, ORDERS, *visits)
    assert collect_sorted_tuples(service_retention(spark, source)) == [
        (date(2023, 3, 1), 1, 1, 2, 0.2, 1.0)
    ]
