"""End-to-end jobs over a folder of landed tables.

Each job takes ``(spark, root)``: ``root`` is the folder holding the landed Parquet tables of
one source. Job parameters (cutoffs, export numbers, types, filters) are keyword arguments
with the defaults a scheduled run uses.
"""
