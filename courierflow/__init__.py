"""Delivery dispatch analytics on Spark.

Places restaurants, drop-offs and couriers in delivery zones, folds claims and
fulfilment events into job states, builds gap-free hourly demand per zone,
forecasts and scores that demand, and answers dispatch questions (coverage,
nearest open jobs, earnings, history) for all zones and couriers at once.

Every operator is a DataFrame-in, DataFrame-out transformation; nothing
collects fact rows to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
