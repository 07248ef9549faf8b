"""Spark-native sales lakehouse: raw order-system loads to a clean layer and a
star schema, with data tests, reconciliation and reports."""
