"""Data sources and sinks: input files, landed API responses, the data lake and exports."""
