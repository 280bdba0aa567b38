"""Multi-step jobs that chain operators, validate intermediate steps and persist the results."""
