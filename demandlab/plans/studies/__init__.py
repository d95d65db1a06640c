"""Hyperparameter studies: consolidation, analysis and proposals for further trials."""
