"""DataFrame-to-DataFrame operators. None collects rows; all are lazy Spark plans."""
