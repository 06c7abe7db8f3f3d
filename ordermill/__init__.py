"""Order analytics on Spark.

Turns raw order exports into clean order lines, loads them into a star schema
(customer, product, warehouse and date dimensions plus order and item facts)
and reports revenue from that star. Every step is a DataFrame transformation
built from Spark's own functions, so the same code runs locally or on a cluster.
"""

from ordermill.config import CleaningConfig, LoadConfig

__all__ = ["CleaningConfig", "LoadConfig"]
