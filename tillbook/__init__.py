"""tillbook: point-of-sale data on Spark.

Cleans raw customer, product, order and order-line files into typed tables,
checks their keys and value ranges, publishes them as consistent snapshots,
exports nested JSON documents, keeps a buyers-per-product table and a price
history current from change feeds (batch or Structured Streaming), and runs
sales, customer and product reports over the published tables.
"""

__version__ = "0.1.0"
