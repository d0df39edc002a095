"""End-to-end jobs: read a source folder, run the operators, return a DataFrame."""
