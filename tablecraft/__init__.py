"""tablecraft: customer analytics and tabular machine learning as Spark jobs.

Every operator is a function from DataFrame to DataFrame (or a ``pyspark.ml``
stage), written with built-in Spark SQL expressions so that Catalyst can push
filters into the scan, prune columns and keep the work inside whole-stage
code generation.  Only bounded results (fitted statistics, quantile edges,
model parameters) ever reach the Spark driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
