"""Domain pipelines and jobs built from operators. They take DataFrames, tables and dates as arguments."""
