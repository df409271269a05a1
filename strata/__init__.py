"""strata: layered, incremental processing of transaction uploads on Spark.

Uploads land as CSV objects, become text rows in a raw layer, typed rows in
bronze, deduplicated and cleaned rows in silver, and small gold marts. Bronze
and silver are audited by declarative rules. Every transform is a DataFrame
function made of built-in Spark expressions with no side effects; every table write
goes through ``sinks``, called by the run functions in ``plans.runs``, the jobs
and the streams.
"""

__all__ = ["schemas", "session"]
