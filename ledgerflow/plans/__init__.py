"""Composed pipelines: the model graph, the end-to-end refresh and one job per report."""
