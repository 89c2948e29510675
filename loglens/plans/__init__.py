"""Whole jobs, and entry points that run a job over a folder of input tables."""
