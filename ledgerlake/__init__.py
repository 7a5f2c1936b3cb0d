"""ledgerlake: workforce analytics and a commerce ETL with type 2 history, on Spark."""

__version__ = "0.1.0"
