"""Batch jobs over the stored tables: dashboard metrics, breakdowns and quality reports.

Each job takes a Spark session and the folder holding the tables, reads what
it needs and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import accounts, alerts, arrival, baskets, corrections, customers, metrics, places, profile, quality, sales, series, windows
from orderlake.operators.enrich import assemble_order_event, dedup_dimension
from orderlake.functions.codec import flatten_order, parse_order_json
from orderlake.schemas import POSITION_COLUMNS
from orderlake.session import ensure_utc, new_work_dir
from orderlake.sources.replace import rewrite_table
from orderlake.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "silver_orders")


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "sales_windows")


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "order_events")


# Dashboard KPIs and charts.


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard KPI: overall sales in gold (every window, status and spelling)."""
    return metrics.total_revenue(_gold(spark, tables_dir))


def total_items_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard KPI: overall units sold in gold."""
    return metrics.total_items_sold(_gold(spark, tables_dir))


def active_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard KPI: distinct provinces with an order in gold, spellings compared exactly."""
    return metrics.active_provinces(_gold(spark, tables_dir))


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard KPI: mean order total over silver, since gold keeps no order count."""
    return metrics.average_order_value(_silver(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI strip in one row: revenue, average order value, items sold, active provinces."""
    return metrics.dashboard_kpis(_gold(spark, tables_dir), _silver(spark, tables_dir))


def revenue_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map data: revenue per place from silver, with the place's coordinates."""
    return metrics.revenue_by_province(_silver(spark, tables_dir))


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend chart: sales per one-minute window across all places, in time order."""
    return metrics.sales_trend(_gold(spark, tables_dir))


def regional_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donut charts: each region's sales and items and its share of the totals."""
    return metrics.regional_share(_gold(spark, tables_dir))


# Gold as a time series.


def peak_minute_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's busiest one-minute window by sales (earliest on ties)."""
    return series.peak_minute_per_province(_gold(spark, tables_dir))


def regional_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's share of sales within every UTC hour of gold."""
    return series.regional_share_by_hour(_gold(spark, tables_dir))


def sales_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative sales and items per place in window order."""
    return series.sales_running_total(_gold(spark, tables_dir))


def sales_trend_rolling_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per window beside the sum over the trailing hour of event time."""
    return series.sales_trend_rolling_hour(_gold(spark, tables_dir))


def sales_forecast_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next hours' sales per place from its hourly trend and daily profile."""
    return series.sales_forecast_by_province(_gold(spark, tables_dir))


# Silver breakdowns.


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, sales and items per product category in silver."""
    return sales.revenue_by_category(_silver(spark, tables_dir))


def revenue_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, sales and items per region and product category."""
    return sales.revenue_by_region_category(_silver(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per payment method, with each one's share."""
    return sales.payment_method_mix(_silver(spark, tables_dir))


def delivery_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per delivery status, cancelled and returned included."""
    return sales.delivery_status_breakdown(_silver(spark, tables_dir))


def net_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross revenue per region beside revenue without cancelled and returned orders."""
    return sales.net_revenue_by_region(_silver(spark, tables_dir))


def customers_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ordering customers and orders per place."""
    return sales.customers_per_province(_silver(spark, tables_dir))


def daily_sales_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, sales and items per UTC day and place."""
    return sales.daily_sales_by_province(_silver(spark, tables_dir))


def sales_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales profile: each UTC hour of the day pooled over all days."""
    return sales.sales_by_hour_of_day(_silver(spark, tables_dir))


def average_order_value_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average order value per UTC hour."""
    return sales.average_order_value_by_hour(_silver(spark, tables_dir))


def hourly_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold aggregation with an hour window and region only, plus order counts."""
    return sales.hourly_sales_by_region(_silver(spark, tables_dir))


def sales_rollup_region_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per place with region subtotals and a grand total."""
    return sales.sales_rollup_region_province(_silver(spark, tables_dir))


def approx_customers_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per UTC hour and region from mergeable sketches."""
    return sales.approx_customers_by_hour(_silver(spark, tables_dir))


def approx_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per region."""
    return sales.approx_order_value_percentiles(_silver(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, revenue, items, first and last order time."""
    return sales.customer_order_summary(_silver(spark, tables_dir))


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers ordered more than once, and their share."""
    return sales.repeat_customer_rate(_silver(spark, tables_dir))


def new_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the UTC day of their first order."""
    return sales.new_customers_per_day(_silver(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the highest revenue."""
    return sales.top_customers_by_revenue(_silver(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by revenue in each category."""
    return sales.top_products_by_revenue(_silver(spark, tables_dir))


# Gold rebuilt from silver in batch.


def gold_batch_windows(spark: SparkSession, tables_dir: str, duration: str = "1 minute", path: str | None = None) -> DataFrame:
    """Rebuild gold from silver in batch, open windows included, in place of an earlier rebuild at ``path``."""
    path = path or f"{new_work_dir(spark, 'gold_batch')}/gold"
    return rewrite_table(windows.windowed_sales(_silver(spark, tables_dir), duration), path)


def gold_unified_places(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Gold with each province's spellings merged, as a table of its own; the stored gold table stays as it is."""
    return rewrite_table(places.unified_places(_gold(spark, tables_dir)), path or f"{new_work_dir(spark, 'gold_places')}/gold")


def gold_withheld_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows the batch rebuild has but the gold stream still holds open."""
    silver = _silver(spark, tables_dir)
    return windows.withheld_windows(windows.windowed_sales(silver), silver)


# Quality reports.


def total_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose sent total disagrees with price times quantity."""
    return quality.total_amount_mismatch(_bronze(spark, tables_dir))


def orders_missing_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders whose customer or product has no dimension row."""
    return quality.orders_missing_dimension(
        _bronze(spark, tables_dir), _table(spark, tables_dir, "customer_dim"), _table(spark, tables_dir, "product_dim")
    )


def order_geo_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze orders whose place matches none of the customer's addresses."""
    return quality.order_geo_mismatch(_bronze(spark, tables_dir), _table(spark, tables_dir, "customer_dim"))


def order_price_vs_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders charged at a price the catalog does not list."""
    return quality.order_price_vs_catalog(_silver(spark, tables_dir), _table(spark, tables_dir, "product_dim"))


def province_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province spellings that differ only in spacing, case or Unicode form."""
    return quality.province_spelling_variants(_silver(spark, tables_dir))


def duplicate_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that arrived more than once, with copies and versions."""
    return quality.duplicate_order_report(_bronze(spark, tables_dir))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing from each topic partition."""
    return quality.topic_offset_gaps(_table(spark, tables_dir, "order_messages"))


def archive_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: lines, blank lines, non-JSON lines and the cap check."""
    return quality.archive_file_stats(_table(spark, tables_dir, "order_archive"))


# Arrival order.


def ingest_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far arrival trails event time, per arrival hour."""
    return arrival.ingest_lag_by_hour(_bronze(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows a one-minute watermark would drop as late, by arrival order."""
    return arrival.late_arrival_report(_bronze(spark, tables_dir))


def dedup_state_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of silver's never-expiring dedup state at the end of each arrival day."""
    return arrival.dedup_state_growth(_bronze(spark, tables_dir))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How delivery statuses change between resent copies of an order."""
    return arrival.status_transition_counts(_bronze(spark, tables_dir))


# Dimensions and enrichment.


def customer_dim_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension reduced to one whole row per id, chosen deterministically."""
    return dedup_dimension(_table(spark, tables_dir, "customer_dim"), "customer_id")


def product_dim_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog reduced to one whole row per id, chosen deterministically."""
    return dedup_dimension(_table(spark, tables_dir, "product_dim"), "product_id")


def enrich_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild each bronze event from its facts and the two dimensions."""
    return assemble_order_event(
        _bronze(spark, tables_dir),
        _table(spark, tables_dir, "customer_dim"),
        _table(spark, tables_dir, "product_dim"),
        keep=("kafka_partition", "kafka_offset"),
    )


def gold_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows where stored gold and gold rebuilt from stored silver disagree."""
    return quality.gold_silver_reconciliation(_gold(spark, tables_dir), _silver(spark, tables_dir))


def province_coordinate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose silver rows carry more than one coordinate pair."""
    return quality.province_coordinate_conflicts(_silver(spark, tables_dir))


def payment_method_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment method spellings that differ only in letter case."""
    return quality.payment_method_variants(_bronze(spark, tables_dir))


def customer_address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose repeated dimension rows disagree on their address."""
    return quality.customer_address_changes(_table(spark, tables_dir, "customer_dim"))


def net_sales_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold window sums beside the same sums without cancelled and returned orders."""
    return windows.net_windowed_sales(_silver(spark, tables_dir))


def forecast_backtest_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the hourly sales forecast per place, beside a same-hour-yesterday baseline."""
    return series.forecast_backtest_by_province(_gold(spark, tables_dir))


def order_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive status changes of an order, summarised per status change."""
    return arrival.status_change_durations(_bronze(spark, tables_dir))


def gold_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows the gold stream would drop as late with a one-minute trigger over arrival time."""
    return arrival.gold_late_rows(_bronze(spark, tables_dir))


def gold_freshness_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far gold trails silver per place: latest event time against latest closed window."""
    return quality.gold_freshness_by_place(_gold(spark, tables_dir), _silver(spark, tables_dir))


def payload_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that producers really send, and the values that the order schema loses."""
    return quality.payload_field_drift(_table(spark, tables_dir, "order_messages"))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they ordered, for marketing segments."""
    return customers.rfm_scores(_silver(spark, tables_dir))


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back, by day of first order and days since."""
    return customers.retention_cohorts(_silver(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the five others that most of its customers also bought, for recommendations."""
    return baskets.bought_together(_silver(spark, tables_dir))


def customer_shopping_sessions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Baskets: the orders that each customer placed in one visit."""
    return customers.shopping_sessions(_silver(spark, tables_dir), pause_minutes)


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank, distinct and most frequent values of every bronze column."""
    return profile.column_profile(_bronze(spark, tables_dir))


def order_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each day's topic records: malformed, lost on the way, waiting, or in gold."""
    places = zip(("partition", "offset", "timestamp"), POSITION_COLUMNS)
    order = parse_order_json(F.col("value").cast("string")).alias("order")
    parsed = _table(spark, tables_dir, "order_messages").select(order, *[F.col(a).alias(b) for a, b in places])
    return corrections.order_funnel(flatten_order(parsed, "order", keep=(*POSITION_COLUMNS, F.col("order").isNull().alias("malformed"))))


def customer_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of one person, linked by a shared email or phone, so that figures can count people."""
    return accounts.account_groups(_table(spark, tables_dir, "customer_dim"))


def sales_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and times with unusually high, unusually low or no sales, for the dashboard's users."""
    return alerts.sales_alerts(_gold(spark, tables_dir))
