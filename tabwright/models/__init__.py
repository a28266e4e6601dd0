"""Regression models and the Spark jobs that train them."""
