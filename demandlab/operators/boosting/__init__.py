"""Boosted regression trees trained in parallel across groups and hyperparameter settings.

MLlib fits one model per call and runs one Spark job per tree level, which is too slow for thousands
of stores or hundreds of trials. This package selects a training strategy by group size:

- A group with at most ``task_rows`` rows forms a single block. Each of its models is trained within
  one task, and the models for all such groups are distributed across the cluster.
- A larger group is split into multiple blocks. Its trees are built level by level from histograms
  aggregated by Spark, and many models share each pass over the blocks.
- A hyperparameter search has enough trials to saturate the cluster without data parallelism. Each
  trial for a larger group runs in one task that reads the binned blocks from the shared directory,
  unless they exceed ``trial_bytes``.

All strategies use every training row and produce the same model.
"""

__all__ = []
