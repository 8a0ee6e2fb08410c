"""meterflow: Spark-native cleaning, features, rollups, forecasting and anomaly
detection for keyed energy time series (meters, turbines, weather stations).

Operators are plain functions from DataFrame to DataFrame; jobs in
``meterflow.plans`` read a folder of raw tables and compose them.
"""

__all__ = ["__version__"]
__version__ = "0.2.0"
