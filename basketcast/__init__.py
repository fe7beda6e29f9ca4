"""basketcast: purchase-propensity analytics on Spark.

From raw e-commerce tables (accounts, orders, order lines, products, category
names, payments and reviews) the package labels which persons buy a chosen
product category in a prediction window, builds per-person history features
at the cutoff before that window, trains a class-weighted boosted-tree model
with Spark MLlib and evaluates it.  Every step is a function from DataFrames to
DataFrames, so the whole job stays one lazy Spark plan until a result is
written or collected.

Subpackages:

* ``sources``   - typed readers for the seven source tables (Parquet or CSV).
* ``functions`` - column expressions shared by operators (time parsing, day counts).
* ``operators`` - relational building blocks: labels, features, encoding,
  sampling, metrics, model, data-quality reports.
* ``plans``     - runnable jobs of ``(spark, data_dir)`` that read the tables and
  return one result DataFrame each.
* ``streaming`` - Structured Streaming versions of order ingest and refreshes.
"""

from basketcast.config import JobConfig

__all__ = ["JobConfig"]
