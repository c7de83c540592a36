"""Reading input tables and writing job results."""
