"""A bronze, silver and gold data lake for an online-course catalogue, built on PySpark."""

__version__ = "0.1.0"
