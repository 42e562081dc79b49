"""omspark: order-management analytics on Spark.

Raw order-system extracts are staged (bronze), turned into an order fact
(silver) and summarised into customer, store and daily profit reports (gold),
all as DataFrame plans that Catalyst optimises. Data-quality checks return
their violating rows as distributed DataFrames; only small reports reach the
Spark driver.

Subpackages:

- ``sources``: declared schemas, raw-table scans, CSV and table sinks.
- ``functions``: column expressions (full name, status label, line amount...).
- ``operators``: reusable DataFrame operators (latest version per key,
  top-k, hierarchy walk, ordered running maximum, bucketed upsert...).
- ``plans``: the models, reports and checks themselves.
- ``streaming``: Structured Streaming jobs over the order and event feeds.
- ``jobs``: one ``(spark, source_dir)`` entry point per published query.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
