"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a publishing job writes to the application's scratch directory and returns the stored
table. To publish to a permanent location, call the job in ``shelfcast.plans`` directly.
"""
