"""Standalone jobs for each step of the daily job, returning its inputs alongside its output.

They reuse the daily job's code, but run over all deliveries instead of only the latest. Use them
to trace an unexpected report value to its step, or to test a settings change on historical data.
"""
