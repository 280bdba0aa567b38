"""I/O for input tables, text files, scratch space, results and saved trees."""
