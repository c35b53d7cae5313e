"""riskfold: credit-risk feature building, rebalancing, model selection and scoring on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), Spark
expressions (``functions``), readers and writers (``sources``), end-to-end jobs over the
loan tables (``plans``) and the streaming scorer (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
