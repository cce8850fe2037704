"""Customer-base analytics on Spark.

Cleans retail invoice lines, rolls them up to per-customer recency, frequency,
tenure and spend (the BG/NBD convention), profiles the data, scores and fits
BG/NBD and Gamma-Gamma models, and validates predictions against a holdout
period.  Every job is a Spark DataFrame plan; see ``clvspark.plans.queries``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
