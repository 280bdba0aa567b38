"""NumPy and Arrow kernels for the corpus operators; each processes a bounded amount of data."""
