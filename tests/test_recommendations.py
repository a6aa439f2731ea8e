from collections import Counter

from tierwise.plans import recommendations

from tests.compare import assert_matches_reference


def test_recommended_products_match_reference(spark, sf001):
    found = recommendations.recommend_products(spark, sf001)
    assert not found.isEmpty()
    assert_matches_reference(found, "recommend_products", sf001)


def test_pairs_of_a_large_order_are_the_same_in_blocks(spark):
    items = spark.createDataFrame([("big", f"P{i}") for i in range(23)] + [("small", "P1"), ("small", "P2"), ("one", "P1")], "order string, product string")
    pairs = {n: Counter(tuple(r) for r in recommendations.basket_pairs(items, n).collect()) for n in (5, 500)}
    assert pairs[5] == pairs[500] and sum(pairs[5].values()) == 23 * 22 + 2


def test_recommendations_by_hand(spark):
    # Made-up orders: B goes with A twice, C once; customer 2 has B already, and no customer means no advice.
    lines = [("1", 9, "A"), ("1", 9, "B"), ("2", 9, "A"), ("2", 9, "B"), ("3", 9, "A"), ("3", None, "C"), (None, 1, "A"), (None, 2, "A"), (None, 2, "B")]
    found = recommendations.recommend(spark.createDataFrame(lines, "order string, customer long, product string"))
    assert sorted((r.customer, r.place, r["product"], r.support) for r in found.collect()) == [
        (1, 1, "B", 1), (1, 2, "C", 1), (2, 1, "C", 1), (9, 1, "C", 1)]


def test_companions_are_counted_where_a_customers_products_lie(spark):
    lines = [("1", 9, "A"), ("1", 9, "B"), ("2", 8, "A")]
    found = recommendations.recommend(spark.createDataFrame(lines, "order string, customer long, product string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Rows of single companions are never shuffled.
    assert "Exchange hashpartitioning" not in plan[:plan.index("Generate explode")]


def test_recommendations_with_companions_too_large_to_broadcast(spark, monkeypatch):
    lines = [(str(n // 3), n % 7, f"P{n * 7 % 41}") for n in range(90)]
    sales = spark.createDataFrame(lines, "order string, customer long, product string")
    broadcast = Counter(tuple(r) for r in recommendations.recommend(sales).collect())
    monkeypatch.setattr(recommendations, "bounded_broadcast", lambda df: df)
    assert broadcast and Counter(tuple(r) for r in recommendations.recommend(sales).collect()) == broadcast
