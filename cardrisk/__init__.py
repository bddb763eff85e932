"""cardrisk: card-payment risk analytics on Spark.

Segment fraud rates, per-card behaviour patterns, dataset profiling, feature
engineering, model training and evaluation, request scoring with evidence, and
streaming twins of the pattern jobs, all as DataFrame operators.
"""

__version__ = "0.9.1"
