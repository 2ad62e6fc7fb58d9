import pytest

from mallpulse.plans import metrics as M
from mallpulse.plans import reports as R
from mallpulse.plans import rules as RU
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def names(tables):
    return R.busiest_names(tables)


REPORTS = [
    ("repeat_customers", lambda t, p: R.repeat_customers(t, p["store"], p["mall"], p["manufacturer"]),
     R.REPEAT_CUSTOMERS_SQL),
    ("repeat_customers_intended",
     lambda t, p: R.repeat_customers_intended(t, p["store"], p["mall"], p["manufacturer"]),
     R.REPEAT_CUSTOMERS_INTENDED_SQL),
    ("store_category_customers", lambda t, p: R.store_category_customers(t, p["mall"], p["store"], "Clothing"),
     R.STORE_CATEGORY_CUSTOMERS_SQL),
    ("store_category_customers_intended",
     lambda t, p: R.store_category_customers_intended(t, p["mall"], p["store"], "Clothing"),
     R.STORE_CATEGORY_CUSTOMERS_INTENDED_SQL),
    ("weekday_category_customers",
     lambda t, p: R.weekday_category_customers(t, p["mall"], "Shoes", "Saturday"),
     R.WEEKDAY_CATEGORY_CUSTOMERS_SQL),
    ("weekday_category_customers_intended",
     lambda t, p: R.weekday_category_customers_intended(t, p["mall"], "Shoes", "Saturday"),
     R.WEEKDAY_CATEGORY_CUSTOMERS_INTENDED_SQL),
    ("recent_heavy_buyers", lambda t, p: R.recent_heavy_buyers(t, p["mall"], "Clothing"),
     R.RECENT_HEAVY_BUYERS_SQL),
    ("recent_heavy_buyers_intended", lambda t, p: R.recent_heavy_buyers_intended(t, p["mall"], "Clothing"),
     R.RECENT_HEAVY_BUYERS_INTENDED_SQL),
]


@pytest.mark.parametrize("name,build,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_flat_join(tables, names, duck, name, build, sql):
    assert_same(build(tables, names), duck, sql)


METRICS_AND_RULES = [
    ("customer_order_count", M.customer_order_count, M.CUSTOMER_ORDER_COUNT_SQL),
    ("customer_order_count_intended", M.customer_order_count_intended, M.CUSTOMER_ORDER_COUNT_INTENDED_SQL),
    ("mall_store_count", M.mall_store_count, M.MALL_STORE_COUNT_SQL),
    ("manufacturer_product_count", M.manufacturer_product_count, M.MANUFACTURER_PRODUCT_COUNT_SQL),
    ("product_rating_percent", M.product_rating_percent, M.PRODUCT_RATING_PERCENT_SQL),
    ("product_rating_percent_intended", M.product_rating_percent_intended,
     M.PRODUCT_RATING_PERCENT_INTENDED_SQL),
    ("underage_purchases", RU.underage_purchases, RU.UNDERAGE_PURCHASES_SQL),
    ("underage_purchases_intended", RU.underage_purchases_intended, RU.UNDERAGE_PURCHASES_INTENDED_SQL),
    ("low_rated_manufacturer", RU.low_rated_manufacturer, RU.LOW_RATED_MANUFACTURER_SQL),
    ("low_rated_manufacturer_intended", RU.low_rated_manufacturer_intended,
     RU.LOW_RATED_MANUFACTURER_INTENDED_SQL),
    ("rating_out_of_range", RU.rating_out_of_range, RU.RATING_OUT_OF_RANGE_SQL),
    ("order_limit_exceeded", RU.order_limit_exceeded, RU.ORDER_LIMIT_EXCEEDED_SQL),
    ("order_limit_exceeded_intended", RU.order_limit_exceeded_intended, RU.ORDER_LIMIT_EXCEEDED_INTENDED_SQL),
    ("rule_flags", RU.rule_flags, RU.RULE_FLAGS_SQL),
    ("rule_gate", RU.rule_gate, RU.RULE_GATE_SQL),
    ("rule_gate_intended", RU.rule_gate_intended, RU.RULE_GATE_INTENDED_SQL),
]


@pytest.mark.parametrize("name,build,sql", METRICS_AND_RULES, ids=[r[0] for r in METRICS_AND_RULES])
def test_metric_or_rule_matches_sql(tables, duck, name, build, sql):
    assert_same(build(tables), duck, sql)
