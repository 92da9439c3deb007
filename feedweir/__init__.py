"""Move JSON records from web feeds through message topics into SQL tables, on Spark."""

__version__ = "0.1.0"
