"""Data lake jobs. Each job reads the stored output of the previous one and is safe to rerun."""
