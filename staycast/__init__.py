"""Revenue and occupancy estimation for holiday rentals on Apache Spark."""

__version__ = "0.1.0"
