"""Insurance customer retention analytics and next best actions on Apache Spark."""

__version__ = "0.1.0"
