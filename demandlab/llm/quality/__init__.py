"""A text quality classifier trained on the corpus it filters."""
