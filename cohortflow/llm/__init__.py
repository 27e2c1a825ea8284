"""Training-data operators: deduplication, filtering, sanitising, formatting and packing of text.

Every operator takes a DataFrame and column names and returns a DataFrame.  Each module ends
with the job that applies its operator to a whole table of a data folder.
"""
