"""Experiment tracking: experiments, runs and run artifacts."""
