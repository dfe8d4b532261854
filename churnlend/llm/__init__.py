"""Preparing text for training language models: cleaning, de-duplicating, scoring, packing.

Every operator takes DataFrames and names of columns; the functions that end a module take
(spark, folder) and run the operator over the folder's whole tables.
"""
