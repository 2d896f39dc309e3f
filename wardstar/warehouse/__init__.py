"""The star schema and the steps that load its dimension, fact and bridge tables."""
