"""Every order report can be read for all orders, live ones or fulfilled ones. All rows are made up."""

from __future__ import annotations

import pytest

from shelfwise.operators import cohorts, fulfilment, inventory, returns, sales, trends
from tests.test_hand_cases import T, D, line, make, order, product

STATUSES = ["delivered", " Created ", "CANCELLED", None]

#: Operator, its tables and the column that counts one for each order of the population.
CASES = [
    (sales.category_sales, "order_items shop_orders products", "sales"),
    (sales.top_products_per_category, "order_items shop_orders products", "units"),
    (sales.monthly_category_units, "order_items shop_orders products", "units"),
    (fulfilment.carrier_summary, "shipments shop_orders", "orders"),
    (fulfilment.carrier_lead_time_split, "shipments shop_orders", None),
    (fulfilment.costliest_orders, "order_items shop_orders products shipments", "rows"),
    (fulfilment.carrier_delivery_sla, "shipments shop_orders", "delivered"),
    (fulfilment.store_profit_and_loss, "order_items shop_orders products shipments order_returns", "orders"),
    (trends.monthly_growth, "order_items shop_orders", "units"),
    (trends.monthly_aov, "order_items shop_orders", None),
    (returns.category_return_impact, "order_items shop_orders products order_returns", "units_sold"),
    (returns.store_demand_share, "order_items shop_orders products stores", "units_sold"),
    (returns.store_return_share, "order_items shop_orders products stores order_returns", "units_returned"),
    (inventory.monthly_store_sales, "order_items shop_orders", "units_sold"),
    (cohorts.repeat_purchase_cohorts, "shop_orders", "rows"),
]


@pytest.mark.parametrize("operator,names,column", CASES, ids=[c[0].__name__ for c in CASES])
def test_population_is_a_choice(spark, operator, names, column):
    at = range(len(STATUSES))
    rows = {
        "products": [product(1)],
        "stores": [(1, "a", "x", None)],
        "shop_orders": [order(i, status=s) for i, s in enumerate(STATUSES)],
        "order_items": [line(i, i, 1) for i in at],
        "order_returns": [(i, 1, D("1.00")) for i in at],
        "shipments": [(i, "c", D("1.00"), T("2025-01-06 10:00:00"), T("2025-01-08 10:00:00")) for i in at],
    }
    if operator is cohorts.repeat_purchase_cohorts:
        # customer i has two orders of status i
        rows["shop_orders"] = [order(10 * i + k, customer=i, ts=f"2025-01-0{k + 1} 10:00:00", status=s) for i, s in enumerate(STATUSES) for k in (0, 1)]
    tables = [make(spark, n, rows[n]) for n in names.split()]
    for excluded, n in (((), 4), (("cancelled",), 2), (("cancelled", "created"), 1)):
        found = operator(*tables, exclude_statuses=excluded).collect()
        assert found
        if column:
            assert (len(found) if column == "rows" else sum(r[column] or 0 for r in found)) == n
