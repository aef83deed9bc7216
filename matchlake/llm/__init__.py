"""Training-data operators over tables of documents and web pages.

Each module holds one operator. Operators take DataFrames, name the columns they read, and ignore
any others, so extra columns with clashing names do no harm. ``queries`` binds them to a folder of
tables.
"""
