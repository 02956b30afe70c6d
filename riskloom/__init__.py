"""riskloom: identity-velocity fraud analytics on Spark.

Cleans an applications table, profiles it, builds identity-velocity features
(how often, and with how many different partners, each identity element was seen
in trailing day windows), ranks features by two-sample Kolmogorov-Smirnov
distance, fits logistic and boosted-tree models with ``pyspark.ml`` and reports
detection rate, false-positive ratio and gains tables.  Every step is a
DataFrame plan; nothing passes whole through the driver.
"""

__all__ = ["session"]
