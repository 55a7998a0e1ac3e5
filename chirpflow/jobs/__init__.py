"""Report jobs: each takes a SparkSession and the input folder and returns a DataFrame."""
