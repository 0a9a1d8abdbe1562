"""Video-game sales ingestion, curation and reporting on Apache Spark."""

__version__ = "0.1.0"
