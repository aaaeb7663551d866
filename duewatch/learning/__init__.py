"""Machine learning models trained on the portfolio and the contact log.

Supervised models hold out the most recent period and return its actual outcomes alongside the
predictions, so model performance can be evaluated on every run.
"""
