"""Sales, service, inventory and ERP analytics for a vehicle distributor, on PySpark."""

__version__ = "0.1.0"
