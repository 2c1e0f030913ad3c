"""Retail sales and customer analytics on Apache Spark.

The package turns four shop tables (customers, products, orders, order lines)
and an order-status change feed into revenue, growth, profitability, segment,
retention and churn reports, staging models and a monthly revenue mart, a
random-forest churn model and the datasets a dashboard reads.  Every job is a
DataFrame plan: filters and projections reach the Parquet scan, aggregation
happens before joins on skewed keys, and only widget-sized results reach the
Spark driver.

Layout:

* ``sources``   - table schemas, readers and writers (Parquet, CSV, JDBC, catalog)
* ``functions`` - column helpers: exact money rounding, ratios, labels, features
* ``operators`` - the reports and models, pure ``DataFrame -> DataFrame`` functions
* ``plans``     - end-to-end jobs that read, compute and publish tables
* ``streaming`` - Structured Streaming jobs over the order lines and status feed
"""

from shoplens.sources.tables import ShopTables, read_shop_tables

__all__ = ["ShopTables", "read_shop_tables"]
