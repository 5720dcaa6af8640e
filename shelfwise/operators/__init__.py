"""Operators: DataFrame -> DataFrame functions grouped by business area.

warehouse   dimensional model (calendar, dimensions, facts)
finance     profit, trends, KPI scorecards, stock value
customers   cohorts, RFM, baskets, distinct-customer estimates
inventory   velocity, stock health, ledger flows, low-stock reports
returns     customer return rates and reasons
supply      delivery delays, lead times, supplier tiers, supply risk
forecast    expected unit sales
quality     rule quarantine, audits, reconciliations
insights    dashboard measures
operations  stock merges, purchase orders, receipts, payments, postings
keys        surrogate keys and dense numbering
present     display text for reports

Reports whose size is bounded by the calendar, the stores, the categories or a
top-k are returned sorted for reading. Outputs that grow with the data (one row
per customer, product, product pair, snapshot row, order or shipment) are
returned unsorted: a global sort would add a full range shuffle that only the
final reader needs.
"""

from importlib import resources


def sql_restatements() -> dict[str, str]:
    """DuckDB SQL that restates some jobs over the raw tables (one view per table name).

    Each ``<job>.sql`` file sits beside the operator modules; tests compare the
    Spark job with it.
    """
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
