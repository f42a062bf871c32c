"""Composed jobs: the segmentation run, its saved results and one entry per report."""
