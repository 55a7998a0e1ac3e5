"""DataFrame -> DataFrame operators: corpus profiling, status collapse, windows, sketches."""
