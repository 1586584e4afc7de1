"""Properties of the layers over generated orders."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from orderlake.operators.windows import closed_windows, windowed_sales, withheld_windows
from tests.helpers import silver_rows

T0 = dt.datetime(2024, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

silver_row = st.fixed_dictionaries(
    {
        "order_id": st.text("abc", min_size=1, max_size=3),
        "timestamp": st.one_of(st.none(), st.integers(0, 600).map(lambda s: T0 + dt.timedelta(seconds=s))),
        "region": st.sampled_from(["R1", "R2", ""]),
        "city_province": st.sampled_from(["P1", "P1 ", "p1"]),
        "quantity": st.integers(-2, 5),
        "total_amount": st.integers(-3, 1000).map(float),
    }
)

bronze_row = st.fixed_dictionaries(
    {
        "order_id": st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
        "timestamp": st.sampled_from([None, "2024-01-01T00:00:10+00:00", "2024-01-01T07:01:00+07:00", "nope"]),
        "price": st.one_of(st.none(), st.sampled_from([0.0, 5.0, 1000.0])),
        "quantity": st.one_of(st.none(), st.integers(-1, 3)),
        "region": st.sampled_from([None, "R", ""]),
        "city_province": st.sampled_from([None, "P"]),
        "delivery_status": st.sampled_from([None, "pending", "cancelled"]),
    }
)


@SETTINGS
@given(st.lists(silver_row, max_size=25))
def test_windows_conserve_sales_and_split_into_closed_and_withheld(spark, rows):
    silver = silver_rows(spark, rows)
    gold = windowed_sales(silver)
    timed = [r for r in rows if r["timestamp"] is not None]
    got = gold.agg(F.sum("total_sales"), F.sum("total_items")).first()
    assert (got[0] or 0.0) == sum(r["total_amount"] for r in timed)
    assert (got[1] or 0) == sum(r["quantity"] for r in timed)
    closed = {tuple(r) for r in closed_windows(gold, silver).collect()}
    held = {tuple(r) for r in withheld_windows(gold, silver).collect()}
    assert not closed & held and closed | held == {tuple(r) for r in gold.collect()}
