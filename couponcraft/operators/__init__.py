"""DataFrame operators: split windows, feature families, quality checks, sketches."""
