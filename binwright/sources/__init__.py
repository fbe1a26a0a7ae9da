"""Read runs from files and tables, and write results."""
