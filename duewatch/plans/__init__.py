"""The daily job and its stages.

Functions named with a verb transform DataFrames. Those that take ``(spark, tables_dir)`` are
end-to-end jobs over the input tables.
"""
