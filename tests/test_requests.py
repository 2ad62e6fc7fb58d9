"""Loads and corrections driven by line requests. All people, products and requests are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mallpulse.plans import corrections, guards, order_requests, people
from mallpulse.plans import loaders as L
from mallpulse.plans import rules as R
from mallpulse.sources import add_together, added_rows, finished_batches, with_added_rows
from mallpulse.sources.schemas import SCHEMAS
from tests.builders import TS, codes, make_tables
from tests.oracle import assert_same, normalise


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_of_an_unfinished_batch_do_not_count(spark, scratch_dir):
    new = spark.createDataFrame([(1, 7)], "order_id bigint, customer_id bigint")
    lines = spark.createDataFrame([(5, 1, 2, 3)], SCHEMAS["order_line"])
    assert add_together(spark, scratch_dir, "a", {"order_header": new, "order_line": lines})

    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("line_item_id"))
    with pytest.raises(Exception, match="stopped"):
        add_together(spark, scratch_dir, "b", {"order_header": new, "order_line": broken})
    assert [b.batch for b in finished_batches(spark, scratch_dir)] == ["a"]
    assert added_rows(spark, scratch_dir, "order_header").count() == added_rows(spark, scratch_dir, "order_line").count() == 1
    assert add_together(spark, scratch_dir, "b", {"order_header": new, "order_line": lines})
    assert not add_together(spark, scratch_dir, "b", {"order_header": new, "order_line": lines})
    assert added_rows(spark, scratch_dir, "order_header").count() == 2
    t = with_added_rows(make_tables(spark, order_line=[(1, 1, 1, 1)]), scratch_dir)
    assert t["order_line"].count() == 3 and t["shopper"].count() == 0


def test_orders_from_requests_match_sql_and_appear_together(spark, tables, duck, scratch_dir):
    got = order_requests.orders_from_requests(tables, tables["line_request"], scratch_dir)
    assert_same(got, duck, order_requests.ORDERS_FROM_REQUESTS_SQL)
    orders, lines = added_rows(spark, scratch_dir, "order_header"), added_rows(spark, scratch_dir, "order_line")
    assert rows(lines) == rows(got.select(*lines.columns))
    assert rows(orders.select("order_id", "customer_id", "order_date")) == rows(got.select("order_id", "customer_id", "order_date").distinct())
    rejects = added_rows(spark, scratch_dir, "rejects", "request_id bigint, reason string")
    assert 0 < rejects.count() == rejects.select("request_id").distinct().count() < tables["line_request"].where("order_id is null").count()


def small_shop(spark):
    shoppers = [(1, "Ana", "Lee", None, None, None, None, None, "ana@x.org", dt.date(1990, 1, 1), None, None),
                (2, "Bo", "Kim", None, None, None, None, None, "bo@x.org", dt.date(2006, 2, 28), None, None)]
    products = [(10, "Mug", None, 2, None, "5"), (11, "Gin", None, 1, None, "9")]
    orders = [(100, 4, 1, dt.date(2026, 4, 1), TS), (200, 4, 2, dt.date(2026, 4, 1), TS)]
    return make_tables(spark, ref_code=codes(), shopper=shoppers, product=products, order_header=orders, order_line=[(50, 100, 10, 4), (50, 100, 10, 4)])


def request(number, day, product, person, quantity, order=None):
    cost = {"Mug": "5", "Gin": "9"}[product]
    first, last, email = {"Ana": ("Ana", "Lee", "ana@x.org"), "Bo": ("Bo", "Kim", "bo@x.org")}[person]
    return (number, dt.datetime(2026, 5, day, 10), product, cost, first, last, email, str(quantity), order)


def test_order_of_a_shopper_and_day(spark, scratch_dir):
    asked = [request(1, 1, "Mug", "Ana", 4), request(2, 1, "Mug", "Ana", 6), request(3, 1, "Gin", "Ana", 6), request(4, 1, "Gin", "Ana", 5),
             request(5, 2, "Gin", "Bo", 11), request(6, 2, "Gin", "Bo", 1, 200), request(7, 2, "Mug", "Ana", 1)]
    got = order_requests.orders_from_requests(small_shop(spark), spark.createDataFrame(asked, SCHEMAS["line_request"]), scratch_dir)
    assert rows(got) == [(51, 201, 1, dt.date(2026, 5, 1), 10, 10), (52, 202, 1, dt.date(2026, 5, 2), 10, 1)]
    assert rows(added_rows(spark, scratch_dir, "rejects", "request_id bigint, reason string")) == [
        (3, "too_many:quantity"), (4, "too_many:quantity"), (5, "bad_value:quantity")]


def test_days_are_judged_with_all_lines_before(spark, scratch_dir):
    t = small_shop(spark)
    asked = [request(1, 1, "Mug", "Ana", 5), request(2, 2, "Mug", "Ana", 1), request(3, 2, "Mug", "Ana", 1), request(4, 3, "Mug", "Ana", 1),
             request(5, 3, "Gin", "Bo", 1), request(6, 3, "Mug", "Bo", 1), request(7, 4, "Mug", "Ana", 1), request(0, 4, "Gin", "Ana", 10)]
    frame = spark.createDataFrame(asked, SCHEMAS["line_request"])
    want = [(0, None, 54, 100), (1, None, 51, 100), (2, "rule:order_limit_exceeded", None, None), (3, "rule:order_limit_exceeded", None, None),
            (4, None, 52, 100), (5, "rule:underage_purchases", None, None), (6, None, 53, 200), (7, "rule:order_limit_exceeded", None, None)]
    for last in (2, 4, 7, 7):  # as the requests arrive, and once more
        got = order_requests.load_daily_requests(t, frame.where(F.dayofmonth("received_at") <= last), scratch_dir)
    assert rows(got.select("request_id", "reason", "line_item_id", "order_id")) == want
    once = order_requests.load_daily_requests(t, frame, scratch_dir + "/once")
    assert rows(once) == rows(got)
    assert rows(added_rows(spark, scratch_dir, "order_line").select("line_item_id")) == [(51,), (52,), (53,), (54,)]


def test_daily_loads_match_a_loop_over_days(spark, tables, duck, scratch_dir):
    """The same as loading each day's requests one after the other, with plain sums."""
    passed = duck.sql(f"SELECT * FROM ({L.LOAD_LINE_ITEMS_SQL}) JOIN (SELECT request_id, CAST(received_at AS DATE) AS day FROM line_request) USING (request_id)").fetchall()
    minors = {r[0] for r in duck.sql("""SELECT order_id FROM order_header JOIN shopper USING (customer_id)
                                        WHERE order_date < CAST(date_of_birth + INTERVAL 252 MONTH AS DATE)""").fetchall()}
    alcohol = {r[0] for r in duck.sql("""SELECT product_id FROM product JOIN ref_code ON code_id = product_type_id AND code_set = 'product_type'
                                         WHERE lower(rtrim(code_name)) = 'alcohol'""").fetchall()}
    units = {r[:2]: r[2] or 0 for r in duck.sql("SELECT order_id, product_id, sum(quantity) FROM (SELECT DISTINCT * FROM order_line) GROUP BY 1, 2").fetchall()}
    want, by_day = {}, {}
    for request_id, _, reason, _, order, product, quantity, day in passed:
        if reason is None and order in minors and product in alcohol:
            reason = "rule:underage_purchases"
        want[request_id] = reason
        if reason is None:
            by_day.setdefault(day, {}).setdefault((order, product), []).append((request_id, quantity))
    for day in sorted(by_day):
        for pair, asked in by_day[day].items():
            total = units.get(pair, 0) + sum(q for _, q in asked)
            if total > 10:
                want.update({request_id: "rule:order_limit_exceeded" for request_id, _ in asked})
            else:
                units[pair] = total
    got = order_requests.load_daily_requests(tables, tables["line_request"], scratch_dir)
    assert {r.request_id: r.reason for r in got.collect()} == want
    ids = got.join(tables["line_request"], "request_id").where("line_item_id is not null").orderBy(F.to_date("received_at"), "request_id").select("line_item_id")
    first = tables["order_line"].agg(F.max("line_item_id")).first()[0] + 1
    assert [r[0] for r in ids.collect()] == list(range(first, first + ids.count()))


@pytest.mark.parametrize("rules", [guards.LINE_RULES, order_requests.DAILY_RULES])
def test_load_under_rules_agrees_with_the_audits(spark, tables, rules):
    """A load's rejects are the lines that the audits report once all lines are stored."""
    plain = L.load_line_items(tables).where("reason is null")
    stored = dict(tables, order_line=tables["order_line"].unionByName(plain.select(*L.LINE_ITEM_COLUMNS)))
    minor = {r.line_item_id for r in R.underage_purchases_intended(stored).collect()}
    low = {r.product_id for r in R.low_rated_products(stored).collect() if "low_rated_manufacturer" in rules}
    rest = stored["order_line"].where(~F.col("line_item_id").isin([*minor]) & ~F.col("product_id").isin([*low])
                                      | (F.col("line_item_id") <= L.max_id(tables["order_line"], "line_item_id")))
    over = {(r.order_id, r.product_id) for r in R.order_limit_exceeded_intended(dict(stored, order_line=rest)).collect()}
    want = {r.request_id: "rule:underage_purchases" if r.line_item_id in minor else "rule:low_rated_manufacturer" if r.product_id in low
            else "rule:order_limit_exceeded" if (r.order_id, r.product_id) in over else None for r in plain.collect()}
    got = L.load_line_items(tables, rules=rules)
    assert {r.request_id: r.reason for r in got.collect() if r.request_id in want} == want
    assert len(set(want.values())) == 3
    with pytest.raises(ValueError, match="unknown rules"):
        L.load_line_items(tables, rules=("no_such_rule",))


def test_reviews_with_an_impossible_rating_are_rejected_under_the_rule(spark):
    asked = [(1, None, None, "Mug", "Alcohol", "Six", "above"), (2, None, None, "Gin", "Alcohol", "Good", "four stars")]
    t = dict(small_shop(spark), product=spark.createDataFrame([(10, "Mug", None, 1, None, "5"), (11, "Gin", None, 1, None, "9")], SCHEMAS["product"]))
    requests = spark.createDataFrame(asked, "request_id bigint, review_name string, review_descr string, product_name string, "
                                            "product_type_name string, rating_short_name string, rating_descr string")
    for rules, want in ((), [(1, None, 7), (2, None, 5)]), (("rating_out_of_range",), [(1, "rule:rating_out_of_range", None), (2, None, 5)]):
        assert rows(L.load_reviews(t, requests, rules).select("request_id", "reason", "rating_id")) == want


def edits(a, b):
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        before, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, before + (x != y))
    return row[-1]


def test_suggested_names_match_all_pairs(spark):
    rng = random.Random(7)
    known = {"", "a", "ab", "abc", "é", "漢字", "cup", "cap"} | {"".join(rng.choice("abcd é") for _ in range(rng.randrange(1, 14))).rstrip() for _ in range(150)}

    def typed(name):
        letters = list(name)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(letters) + 1)
            letters[at: at + rng.randrange(2)] = rng.choice(["", "a", "é", "x"])
        return "".join(letters)
    asked = [typed(rng.choice(sorted(known))).upper() + "  " for _ in range(400)] + [None, "", "zzzzzzzz", "cop"]
    requests = spark.createDataFrame(list(enumerate(asked)), "request_id bigint, product_name string")
    product = spark.createDataFrame([(n + " ",) for n in sorted(known)] * 2 + [(None,)], "product_name string")
    want = {}
    for i, name in enumerate(asked):
        name = None if name is None else name.rstrip(" ").lower()
        if name is not None and name not in known:
            distance, best = min((edits(name, k), k) for k in known)
            want[i] = (best, distance) if distance <= 3 else (None, None)
    assert {r.request_id: (r.suggested_name, r.distance) for r in corrections.suggest_product_names(requests, product).collect()} == want
    assert len(want) > 150


def test_names_that_share_only_common_words_are_not_compared(spark):
    rng = random.Random(3)
    middles = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(300)]
    known = spark.createDataFrame([(f"coastal {m} lager",) for m in middles], "name string")
    unknown = spark.createDataFrame([(f"coastal {m} novel",) for m in middles], "name string")
    assert corrections.names_to_compare(unknown, known).distinct().count() < known.count() * unknown.count() / 20


def test_registered_shoppers_match_sql_and_are_added_once(spark, tables, duck, scratch_dir):
    got = people.register_shoppers(tables, tables["line_request"], scratch_dir)
    assert got.schema.simpleString() == tables["shopper"].schema.simpleString()
    assert_same(got, duck, people.REGISTER_SHOPPERS_SQL)
    stored = with_added_rows(tables, scratch_dir)
    assert stored["shopper"].count() == got.count() > tables["shopper"].count()
    assert people.register_shoppers(stored, tables["line_request"], scratch_dir, "again").count() == got.count()


def test_merged_records_take_over_all_orders(spark, tables, scratch_dir):
    got = people.merge_shopper_records(tables, scratch_dir).collect()
    shoppers = sorted(tables["shopper"].collect())
    owner = {s.customer_id: s.customer_id for s in shoppers}

    def find(i):
        while owner[i] != i:
            i = owner[i]
        return i
    seen = {}
    for s in shoppers:
        text = {c: s[c].strip().lower() if s[c] is not None else None for c in ("first_name", "last_name", "phone_number", "email")}
        for key in (("email", text["email"]), (text["first_name"], text["last_name"], text["phone_number"])):
            if None not in key:
                a, b = find(seen.setdefault(key, s.customer_id)), find(s.customer_id)
                owner[max(a, b)] = min(a, b)
    columns = tables["shopper"].columns[1:]
    want, heads = {}, tables["order_header"].select("order_id", "customer_id").collect()
    for s in shoppers:
        person = want.setdefault(find(s.customer_id), [0, *[None] * len(columns), 0])
        person[0] += 1
        person[1:-1] = [s[c] if old is None else old for c, old in zip(columns, person[1:-1])]
    for order in heads:
        if order.customer_id in owner:
            want[find(order.customer_id)][-1] += 1
    moved = added_rows(spark, scratch_dir, "customer_map", "old_customer_id bigint, customer_id bigint")
    assert {tuple(r) for r in moved.collect()} == {(i, find(i)) for i in owner if find(i) != i}
    assert normalise(map(tuple, got)) == normalise((i, *person) for i, person in want.items())
    orders = {r.order_id: r.customer_id for r in added_rows(spark, scratch_dir, "order_header").collect()}
    assert orders == {o.order_id: find(o.customer_id) if o.customer_id in owner else o.customer_id for o in heads}
    assert len(want) < len(shoppers)
