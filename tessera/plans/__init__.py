"""Table-level jobs: read a data folder, run the operators, write and return result tables."""
