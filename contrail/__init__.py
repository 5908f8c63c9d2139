"""contrail: airline operations data on Spark.

Reads the daily source-system feeds (master data, customers, flight operations,
reservations, payments), conforms them to typed contracts, quarantines bad rows,
applies change feeds to current tables and customer history, loads a star schema
and reports punctuality, load factor, revenue, baggage and satisfaction.

Every job is a DataFrame plan: Catalyst and AQE choose the physical strategy.
"""

__version__ = "0.1.0"
