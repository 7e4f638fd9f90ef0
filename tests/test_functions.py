"""Column functions: text cleaning, money rounding and sums, cart JSON typing."""

import json

import pytest
from pyspark.sql import functions as F

from cartlake.functions import cartjson
from cartlake.functions.money import exact_sum, finite_or_null, round_money
from cartlake.functions.status import status_group
from cartlake.functions.text import full_name, lower_text, title_case, trim_text


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0].r


@pytest.mark.parametrize("raw, expected", [
    ("  ab  ", "ab"),
    ("\tab ", "ab"),
    (" a b　", "a b"),
    ("", ""),
    (None, None),
])
def test_trim_removes_unicode_white_space(spark, raw, expected):
    assert one(spark, trim_text("v"), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    (" mary-jane ", "Mary-Jane"),
    ("o'neil", "O'neil"),
    ("SMITH", "Smith"),
    ("new york", "New York"),
    ("jean.luc(x)y", "Jean.Luc(X)Y"),
    ("élodie  béart", "Élodie  Béart"),
    ("a_b+c@d", "A_B+C@D"),
    ("1st street", "1st Street"),
    ("", ""),
    (None, None),
])
def test_title_case(spark, raw, expected):
    assert one(spark, title_case("v"), raw) == expected


def test_lower_and_full_name(spark):
    assert one(spark, lower_text("v"), " DeLivered\t") == "delivered"
    df = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string")
    assert [r.n for r in df.select(full_name("a", "b").alias("n")).collect()] == ["A B", None]


@pytest.mark.parametrize("value, expected", [
    (1.005, 1.0),      # 1.005 * 100 is just below 100.5 in binary
    (2.675, 2.68),
    (0.125, 0.13),     # exact half: away from zero
    (-0.125, -0.13),
    (16.5, 16.5),
])
def test_round_money(spark, value, expected):
    assert one(spark, round_money("v"), value, "v double") == expected


def test_exact_sum_ignores_row_order(spark):
    values = [0.1] * 10 + [1e6, -1e6, 0.3]
    a = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    b = spark.createDataFrame([(v,) for v in reversed(values)], "v double").coalesce(1)
    assert a.agg(exact_sum("v")).collect()[0][0] == b.agg(exact_sum("v")).collect()[0][0] == 1.3


def test_non_finite_money_is_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (-1.0,), (0.0,)], "v double")
    assert [r.r for r in df.select(finite_or_null("v").alias("r")).collect()] == [None, None, -1.0, 0.0]


def test_status_group(spark):
    df = spark.createDataFrame([("delivered",), ("shipped",), ("cancelled",), ("returned",), ("pending",), (None,)], "s string")
    assert [r.g for r in df.select(status_group("s").alias("g")).collect()] == [
        "completed", "completed", "failed", "failed", "in_progress", "in_progress"]


def items_of(spark, text):
    df = spark.createDataFrame([(text,)], "p string").select(F.explode(cartjson.typed_items("p")).alias("i"))
    return df.select(
        F.col("i.quantity").alias("q"),
        cartjson.is_bad_integer(cartjson.scalar_text(
            F.from_json("i.element", cartjson.ITEM_FIELDS)["quantity"], F.col("i.element"), "quantity")).alias("bad_q"),
        F.col("i.product_id").alias("id"),
        F.col("i.unit_price").alias("price"),
        F.col("i.element").alias("e"),
        F.col("i.bad").alias("bad"),
    ).collect()


def test_cart_item_typing(spark):
    cart = json.dumps([
        {"id": 1, "quantity": 2, "price": 3.5},
        {"id": "2", "quantity": "4", "price": "7.25"},
        {"id": 3, "quantity": "+5", "price": "n/a"},
        {"id": 4, "quantity": 2.5},
        {"id": 5, "quantity": "2.5"},
        {"id": 6, "quantity": 2.0},
        {"id": 7, "quantity": True},
        {"id": 8, "quantity": None, "price": None},
        {"id": 9, "quantity": {"n": 1}},
        {"id": 10},
    ])
    rows = items_of(spark, cart)
    assert [(r.id, r.q, r.bad_q) for r in rows] == [
        (1, 2, False), (2, 4, False), (3, 5, False), (4, None, True), (5, None, True), (6, None, True),
        (7, None, True), (8, None, False), (9, None, False), (10, None, False)]
    assert [r.price for r in rows][:4] == [3.5, 7.25, None, None]
    assert [r.bad for r in rows] == [r.bad_q for r in rows]
    assert json.loads(rows[5].e) == {"id": 6, "quantity": 2.0} and "2.0" in rows[5].e


def test_text_that_only_looks_like_a_number_or_nested_value_is_bad(spark):
    cart = [{"id": "[5]"}, {"id": "12\n"}, {"id": 1, "quantity": "{x}"}, {"id": [5]}, {"id": 1, "quantity": {"x": 1}}]
    assert [r.bad for r in items_of(spark, json.dumps(cart))] == [True, True, True, False, False]


@pytest.mark.parametrize("text, n", [
    ('[{"id": 1}]', 1),
    (json.dumps(json.dumps([{"id": 1}, {"id": 2}])), 2),
    ("[]", 0),
    ("null", 0),
    ('{"id": 1}', 0),
    ('[{"id": 1}', 0),
    (json.dumps(json.dumps(json.dumps([{"id": 1}]))), 0),
])
def test_cart_array_forms(spark, text, n):
    assert len(items_of(spark, text)) == n


def test_text_after_a_json_value_makes_it_invalid(spark):
    texts = {'[{"id":1}]': True, ' {"a":1}\n': True, "5": True, "null": True, '[{"id":1}] x': False,
             '[1] [2]': False, '{"a":1} {"x":1}': False, '{"a":1} junk}': False, "5 junk": False, '"a" b': False,
             "1,2": False, "": False, '[{"id":1}': False}
    rows = spark.createDataFrame(list(texts.items()), "text string, valid boolean")
    wrong = rows.where(~F.col("valid").eqNullSafe(cartjson.is_one_value("text"))).collect()
    assert wrong == []
