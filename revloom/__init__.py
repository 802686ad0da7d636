"""Revenue, product-usage, support and query-quality analytics on Apache Spark."""

from revloom.sources.raw import Sources
from revloom.storage.tables import Store

__all__ = ["Sources", "Store"]
