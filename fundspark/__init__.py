"""fundspark: investment-fund analytics as composable Spark DataFrame jobs.

The package reads fund, price, index, holdings and investor-transaction tables, validates and cleans them, builds a
star schema, and computes flow reports, investor analytics, return and risk metrics and a composite fund scorecard.
Every operator is a function from DataFrames to a DataFrame built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
