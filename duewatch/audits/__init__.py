"""Data-quality checks that show how invalid or inconsistent inputs affect the report."""
