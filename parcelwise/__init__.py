"""parcelwise: marketplace delivery analytics on Apache Spark.

Raw order-system extracts become staged relations and five marts; the marts
answer whether late deliveries lower review scores, rank sellers, follow
customer cohorts, profile the data, train and monitor a delay classifier,
and score requests in batch or as a stream.
"""

__version__ = "0.1.0"
