"""orderlake: a food-delivery order lakehouse on plain Apache Spark.

Orders arrive as broker messages and as bulk history; they are landed
(bronze), parsed, unioned and enriched into one wide table (silver), modelled
as a star schema with Type 1 and Type 2 dimensions (gold), then reported on
and checked for quality. Every step is a DataFrame operator; see
:mod:`orderlake.plans.jobs` for the jobs and :mod:`orderlake.plans.refresh`
for the end-to-end refresh.
"""

__version__ = "0.1.0"
