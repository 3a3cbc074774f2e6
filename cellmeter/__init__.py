"""Mobile data-usage analytics on PySpark: a speed layer, a batch layer and the reports built on them."""

__version__ = "0.1.0"
