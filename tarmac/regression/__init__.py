"""Linear models for any table.

Spark aggregates the rows into sufficient statistics whose size depends on the model, not on the
data volume. Only those aggregates are collected to the driver.
"""
