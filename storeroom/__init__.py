"""storeroom: retail operations analytics on Spark.

Meter-usage reporting, order and invoice pipelines, support-ticket queries,
mixed-encoding text repair, table loading with defaults, generated ids and
integrity checks, and streaming ingestion, all written as DataFrame jobs.
"""

from storeroom.session import prepare_session

__all__ = ["prepare_session"]
