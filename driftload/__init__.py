"""Load, publish and monitor a daily CSV feed with schema drift, using Apache Spark."""

__version__ = "0.1.0"
