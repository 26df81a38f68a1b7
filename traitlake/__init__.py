"""traitlake: PySpark jobs for personality-questionnaire data, from raw
submissions and upload files through a gated Bronze table to Silver scores
and Gold statistics."""

__version__ = "0.1.0"
