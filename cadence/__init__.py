"""cadence: customer analytics for a retail order warehouse, built on Spark.

Three analyses share one set of DataFrame operators:

* churn prediction from point-in-time customer features (``cadence.plans.churn``),
* seasonal market-basket rules between products (``cadence.plans.rules``),
* recency / frequency / monetary segmentation of one currency's customers
  (``cadence.plans.rfm``),

plus the data-quality profiles, feature selection, model evaluation and
distribution tables those analyses report, and streaming jobs that keep the
daily sales and per-customer RFM figures current as order lines arrive.
"""

__version__ = "0.1.0"
