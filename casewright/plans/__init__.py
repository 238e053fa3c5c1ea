"""End-to-end jobs that apply operators to input DataFrames and write the results to an output directory."""
