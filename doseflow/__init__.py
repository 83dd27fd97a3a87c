"""doseflow: drug-response screening analytics on Spark.

Layers (bronze, staging, marts), declarative data-quality rules, audits,
profiling, curve history and revisions, streaming upkeep of the marts, and a
random-forest model, all written as DataFrame operators.
"""

__version__ = "0.1.0"
