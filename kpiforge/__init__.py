"""kpiforge: document-to-KPI analytics on Spark.

Tables are recovered from office documents, cleaned, grouped, described,
forecast or classified, and the results fill KPI report templates.  Every
operator is a plain function over DataFrames or Columns, so Catalyst plans
whole jobs and each step runs distributed.
"""

__version__ = "0.1.0"
