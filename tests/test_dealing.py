"""Large tables are dealt to as many tasks as their rows need."""

import re

import pytest

from mallpulse.operators import relations
from mallpulse.plans import approximate, baskets, buying, rules, sales


@pytest.mark.parametrize("query", [
    rules.order_limit_exceeded, rules.order_limit_exceeded_intended, rules.rule_flags, rules.rule_gate,
    rules.rule_gate_intended, buying.split_revenue_by_mall, buying.heavy_buying_weeks, buying.mall_customer_overlap,
    approximate.approx_order_size_quantiles, baskets.co_purchased_products,
    sales.line_item_details])
def test_lines_are_dealt_to_more_tasks_as_they_grow(tables, monkeypatch, query):
    monkeypatch.setattr(relations, "TASK_ROWS", 1000)
    expected = relations.task_count(tables["order_line"])
    assert expected > 50
    plan = query(tables)._jdf.queryExecution().executedPlan().toString()
    assert f", {expected}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("query", [rules.underage_purchases, rules.underage_purchases_intended, rules.rule_flags, rules.rule_gate, rules.rule_gate_intended])
def test_copies_of_lines_are_collapsed_in_small_shares(tables, monkeypatch, query):
    monkeypatch.setattr(relations, "TASK_ROWS", 1000)
    plan = query(tables)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(line_item_id#\d+L?, {relations.task_count(tables['order_line'])}\), REPARTITION_BY_NUM", plan)
