"""Text corpus preprocessing for language model training.

Each operator lives in its own module, and takes and returns DataFrames. ``jobs`` applies them
to the corpus tables with production parameters. Nothing else in the library imports this package.
"""
