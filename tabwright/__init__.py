"""Profile, clean, model and score wide numeric tables on Spark."""

__version__ = "0.1.0"
