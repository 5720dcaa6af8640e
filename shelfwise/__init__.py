"""shelfwise: retail warehouse and analytics jobs written as Spark DataFrame plans.

The package reads a retailer's raw source tables (stores, shoppers, suppliers,
products, sales, returns, purchasing, receiving and a signed stock ledger),
loads them into typed silver tables, builds a dimensional warehouse from them,
keeps stock balances current in batch or with Structured Streaming, and runs
finance, customer, basket, inventory, supplier and data-quality analyses on top.

Every analysis is a function ``DataFrame(s) -> DataFrame`` built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
