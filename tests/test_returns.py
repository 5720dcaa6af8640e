from builders import bundle, line, product

from shelfwise.operators import returns


def _return(rid, lid, qty, reason):
    return dict(return_id=rid, sales_order_line_id=lid, return_quantity=qty, return_reason=reason)


def test_reasons_are_cleaned_and_shared(spark):
    # Made-up reasons with the padding, case and blanks that feeds deliver.
    silver = bundle(spark, customer_return=[
        _return(1, 1, 2, "  Damaged "), _return(2, 2, 1, "damaged"), _return(3, 3, 1, None),
        _return(4, 4, 4, "   "), _return(5, 5, 2, "Wrong Size"),
    ])
    rows = {r.reason: r for r in returns.return_reasons(silver).collect()}
    assert set(rows) == {"damaged", "unspecified", "wrong size"}
    assert (rows["damaged"].returns, rows["damaged"].units) == (2, 3)
    assert (rows["unspecified"].returns, rows["unspecified"].units) == (2, 5)
    assert abs(sum(r.unit_share for r in rows.values()) - 1) < 1e-12


def test_category_return_rates_count_each_line_once(spark):
    silver = bundle(
        spark,
        product=[product(1, category="Audio"), product(2, category=None)],
        sales_order_line=[line(1, 1, 1, qty=4), line(1, 1, 1, qty=4), line(2, 1, 2, qty=5), line(3, 2, 1, qty=6)],
        customer_return=[_return(1, 1, 1, "x"), _return(2, 1, 2, "y"), _return(3, 9, 7, "z")],
    )
    rows = {r.category_name: r for r in returns.category_return_rates(silver).collect()}
    audio = rows["Audio"]
    assert (audio.lines, audio.units_sold, audio.units_returned, audio.returned_lines) == (2, 10, 3, 1)
    assert abs(audio.return_rate - 0.3) < 1e-12
    assert rows[None].units_returned == 0 and rows[None].return_rate == 0.0
