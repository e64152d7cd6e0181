"""shiftmetrics: incident load per worker against shift staffing, on Spark."""

__version__ = "0.1.0"
