import datetime as dt

from tierwise.plans import activity
from tierwise.plans.layers import Layers
from tierwise.schemas import SILVER
from tierwise.sources.warehouse import Warehouse


def exact(sales):
    """Distinct customers of each range by direct counting."""
    by_day = {}
    for day, customer in sales:
        if day and customer is not None:
            by_day.setdefault(day, set()).add(customer)
    out, day = {}, min(by_day)
    while day <= max(by_day):
        out[day] = [len(set().union(*(by_day.get(day - dt.timedelta(n), ()) for n in range(length)))) for length in activity.RANGES]
        day += dt.timedelta(1)
    return out


def test_estimates_are_close_to_exact_counts(spark, sf001):
    sales = Layers(spark, sf001).crm_sales_details.select("sls_order_dt", "sls_cust_id").collect()
    expected = exact(sales)
    found = {r[0]: list(r)[1:] for r in activity.trailing_active_customers(spark, sf001).collect()}
    assert found.keys() == expected.keys()
    for day, counts in expected.items():
        assert all(abs(f - e) <= 0.05 * e for f, e in zip(found[day], counts)), (day, found[day], counts)


def test_late_sales_add_to_their_own_day(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    first, later = dt.date(2024, 1, 1), dt.date(2024, 1, 10)

    def add(*rows):
        sales = [(None, None, customer, day, None, None, None, None, None, None) for day, customer in rows]
        activity.add_sales(wh, spark.createDataFrame(sales, SILVER["crm_sales_details"]))
        found = activity.active_customers(activity.daily_summaries(wh)).collect()
        return {r.activity_date.day: (r.active_7, r.active_30) for r in found}

    assert activity.active_customers(activity.daily_summaries(wh)).collect() == []
    found = add((first, 1), (later, 1), (later, 2), (None, 3), (first, None))
    assert len(found) == 10 and found[1] == (1, 1) and found[8] == (0, 1) and found[10] == (2, 2)
    assert add((first, 5), (first, 1))[10] == (2, 3)
