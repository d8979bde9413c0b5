"""reachgrid: outreach call-log analytics on Spark.

Profiles and cleans a log of calls from sales representatives to healthcare
contacts, derives per-call features, trains and evaluates "will the call
connect" models, scores every call in every slot of a weekly grid and books a
conflict-free weekly schedule.  Every step is a DataFrame-in, DataFrame-out
operator built on Spark SQL and MLlib.
"""

__all__ = ["session"]
