"""Composed plans: the drug-response layers, reports and the jobs that run them."""
