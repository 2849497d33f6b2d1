"""Quality checks, cleaning and analytics for the sensor readings of a turbine fleet, on Spark."""

__version__ = "0.1.0"
