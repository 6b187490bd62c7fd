"""Reporting marts, each computed from fact and dimension DataFrames, whether or not those are stored."""
