"""Profiling and parsing of the CSV files delivered to the landing folders."""
