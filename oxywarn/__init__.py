"""Early warning of blood-oxygen drops from heart-rate and SpO2 recordings, on Apache Spark."""

__version__ = "0.1.0"
