"""Column-expression builders. Each returns a ``Column`` made of Spark built-ins."""
