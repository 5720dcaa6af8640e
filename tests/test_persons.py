"""Merging customer records that share an email; all people are made up."""

from builders import bundle, d, order, shopper
from shelfwise.operators import persons


def test_records_with_one_email_become_one_customer(spark):
    people = [
        {**shopper(7, None, "Roe", " Jo@X.example "), "gender": "F", "state": "NY"}, {**shopper(3, None, "Doe", "jo@x.example"), "state": None},
        {**shopper(5, "Jo", "Poe", "JO@x.EXAMPLE"), "date_of_birth": d("1980-02-02")}, shopper(1, "Al", "One", "\tjo@x.example"),
        shopper(10, "No", "Mail", "  "), shopper(11, "No", "Mail", ""), *[shopper(i, "A", "Lot", "desk@x.example") for i in range(100, 400)],
    ]
    people[1]["date_of_birth"] = None
    orders = [order(1, 7), order(2, 3, status="Cancelled"), order(3, 7, when=None), order(4, 999), order(5, 11), *[order(i, i) for i in range(100, 400)]]
    silver = bundle(spark, shopper=people, sales_order=orders)
    survivors = persons.surviving_ids(silver.shopper)
    ids = {r.customer_id: r.surviving_id for r in survivors.collect()}
    assert ids == {7: 3, 3: 3, 5: 3, 1: 1, 10: 10, 11: 11} | {i: 100 for i in range(100, 400)}
    moved = persons.reassign(silver.sales_order, survivors)
    assert moved.columns == silver.sales_order.columns and moved.schema["customer_id"].dataType == silver.sales_order.schema["customer_id"].dataType
    assert {r.sales_order_id: r.customer_id for r in moved.collect()} == {1: 3, 2: 3, 3: 3, 4: 999, 5: 11} | {i: 100 for i in range(100, 400)}
    rows = {r.customer_id: r for r in persons.merged_customers(silver.shopper, moved).collect()}
    assert tuple(rows[3]) == (3, "jo@x.example", "Jo", "Doe", "F", d("1980-02-02"), "NY", 3, 3)
    assert (rows[100].merged_records, rows[100].orders, rows[1].orders, rows[11].orders) == (300, 300, 0, 1)
    assert sum(r.merged_records for r in rows.values()) == len(people) and len(rows) == 5


def test_merge_writes_all_three_tables(spark, small_dir, monkeypatch):
    from shelfwise.plans import jobs

    written = {}
    write = jobs.table_write
    monkeypatch.setattr(jobs, "table_write", lambda df, path, **options: (write(df, path, **options), written.setdefault(path.rsplit("/", 1)[1], path)))
    people = jobs.merge_duplicate_customers(spark, small_dir)
    assert set(written) == {"surviving_customer", "sales_order", "customer"}
    before, after = (spark.read.parquet(path) for path in (f"{small_dir}/sales_order.parquet", written["sales_order"]))
    assert after.count() == before.count() and after.columns == before.columns
    known = after.join(people, "customer_id", "left_semi").count()
    assert known == people.agg({"orders": "sum"}).first()[0]
    assert spark.read.parquet(written["surviving_customer"]).count() == spark.read.parquet(f"{small_dir}/shopper.parquet").count()
