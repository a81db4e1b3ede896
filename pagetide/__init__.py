"""Page-view and edit analytics for a family of wikis, built on Apache Spark."""

__version__ = "0.1.0"
