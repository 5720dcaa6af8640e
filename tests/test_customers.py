import itertools
import random
from collections import Counter

from builders import bundle, line, order, product, shopper
from shelfwise.operators import customers
from shelfwise.plans import jobs


def test_cohort_offsets_count_month_boundaries(spark):
    silver = bundle(
        spark,
        sales_order=[
            order(1, cid=1, when="2024-01-31 23:00:00"),
            order(2, cid=1, when="2024-02-01 01:00:00"),
            order(3, cid=2, when="2024-01-05 00:00:00"),
            order(4, cid=2, when="2025-01-05 00:00:00"),
            order(5, cid=3, when="2024-03-01 00:00:00", status="Cancelled"),
        ],
    )
    rows = {(r.cohort_month.isoformat(), r.month_offset): r for r in customers.cohort_activity(silver).collect()}
    assert rows[("2024-01-01", 0)].active_customers == 2
    assert rows[("2024-01-01", 1)].active_customers == 1
    assert rows[("2024-01-01", 12)].cohort_size == 2
    retention = customers.cohort_retention(silver).collect()
    assert len(retention) == 1
    r = retention[0]
    assert r.cohort == "2024-01" and r.m0 == 1.0 and r.m1 == 0.5 and r.m2 is None and r.m12 == 0.5


def test_rfm_segment_rules_both_sides_of_each_threshold(spark):
    rows = [
        (1, 200000.0, 500, 1),  # VIP beats churn
        (2, 199999.99, 70, 1),  # churn risk at exactly 70
        (3, 10.0, 69, 1),  # regular: not recent enough for occasional
        (4, 10.0, 30, 29),  # occasional
        (5, 10.0, 30, 30),  # regular: 30 orders is not occasional
        (6, 10.0, 31, 1),  # regular
    ]
    df = spark.createDataFrame(rows, "id int, spend double, recency int, orders int")
    from pyspark.sql import functions as F

    out = dict(
        df.select("id", customers.rfm_segment(F.col("spend"), F.col("recency"), F.col("orders")).alias("s")).collect()
    )
    assert out == {1: "1. VIP (High Value)", 2: "4. Churn Risk", 3: "2. Regular", 4: "3. Occasional",
                   5: "2. Regular", 6: "2. Regular"}


def _brute_force_pairs(lines, names):
    by_order = {}
    for lid, oid, pid in lines:
        by_order.setdefault(oid, []).append(pid)
    counts = Counter()
    for pids in by_order.values():
        for a, b in itertools.permutations(range(len(pids)), 2):
            if pids[a] != pids[b]:
                counts[(pids[a], names[pids[b]])] += 1
    return counts


def test_basket_attach_rate_matches_brute_force(spark):
    rng = random.Random(7)
    # Products 1 and 2 share a name, so pairs between them count under that name.
    names = {1: "Mug", 2: "Mug", 3: "Tote", 4: "Lamp", 5: "Pen"}
    lines, lid = [], 0
    for oid in range(1, 40):
        for _ in range(rng.randint(0, 6)):
            lid += 1
            lines.append((lid, oid, rng.randint(1, 5)))
    silver = bundle(
        spark,
        product=[product(p, name=n) for p, n in names.items()],
        sales_order_line=[line(l, o, p) for l, o, p in lines] + [line(1, lines[0][1], lines[0][2])],
    )
    got = {(r.lead_product_id, r.attached_product_name): r for r in customers.basket_attach_rate(silver, n=None).collect()}
    expected = _brute_force_pairs(lines, names)
    assert {k: r.pair_count for k, r in got.items()} == dict(expected)
    lead_lines = Counter(p for _, _, p in lines)
    for (a, _), r in got.items():
        assert abs(r.attach_rate - r.pair_count / lead_lines[a]) < 1e-12


def test_rfm_quintile_scores_match_exact_shares(spark, small_dir):
    silver_scores = {r.customer_id: r for r in jobs.rfm_quintile_scores(spark, small_dir).collect()}
    measures = jobs.rfm_segments(spark, small_dir).select("customer_id", "recency_days", "orders", "spend").collect()
    n = len(measures)
    assert n == len(silver_scores)

    def exact(values, better_is_larger):
        worse = {v: sum(1 for w in values.values() if (w < v if better_is_larger else w > v)) for v in set(values.values())}
        return {cid: 1 + 5 * worse[v] // n for cid, v in values.items()}

    checks = [
        ("r_score", exact({m.customer_id: m.recency_days for m in measures}, False)),
        ("f_score", exact({m.customer_id: m.orders for m in measures}, True)),
        ("m_score", exact({m.customer_id: m.spend for m in measures}, True)),
    ]
    for field, truth in checks:
        assert {cid: getattr(r, field) for cid, r in silver_scores.items()} == truth
    for r in silver_scores.values():
        assert r.rfm_code == f"{r.r_score}{r.f_score}{r.m_score}"


def test_approx_monthly_customers_within_tolerance(spark, small_dir):
    from pyspark.sql import functions as F

    approx = jobs.approx_monthly_customers(spark, small_dir)
    orders = spark.read.parquet(f"{small_dir}/sales_order.parquet").filter(F.col("order_date").isNotNull())
    exact = orders.groupBy("store_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("exact")
    )
    rows = approx.join(exact, ["store_id", "month"]).collect()
    assert len(rows) == approx.count()
    good = sum(1 for r in rows if abs(r.customers - r.exact) <= -(-5 * r.exact // 100))
    assert good >= 0.95 * len(rows)
    assert all(1 <= r.customers <= r.orders for r in rows)


def test_store_bundle_shares_sum_to_one(spark, small_dir):
    from pyspark.sql import functions as F

    sums = jobs.store_bundles(spark, small_dir).groupBy("store_name", "lead_product").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in sums.collect())


def test_rfm_uses_latest_order_of_any_status_as_anchor(spark):
    silver = bundle(
        spark,
        shopper=[shopper(1), shopper(2, first=None)],
        sales_order=[
            order(1, cid=1, when="2024-01-01 10:00:00"),
            order(2, cid=2, when="2024-01-05 10:00:00"),
            order(3, cid=2, when="2024-03-11 10:00:00", status="Cancelled"),
        ],
        sales_order_line=[line(1, 1, 1, 2, 5), line(2, 2, 1, 1, 5), line(3, 3, 1, 1, 5)],
    )
    rows = {r.customer_id: r for r in customers.rfm_segments(silver).collect()}
    assert rows[1].recency_days == 70 and rows[1].segment == "4. Churn Risk"
    assert rows[2].full_name is None and rows[2].recency_days == 66
