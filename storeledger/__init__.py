"""storeledger: an e-commerce warehouse built as Spark DataFrame jobs.

Raw shop tables (customers, products, orders, order lines, payments,
shipments, refunds, campaigns) are cleaned and deduplicated, modelled as a
star schema, summarised into reporting marts and checked by data-quality
tests.  Every step is a DataFrame -> DataFrame function; ``storeledger.jobs``
runs them over a folder of raw tables.
"""

__version__ = "0.1.0"
