"""Game recommender pipelines: feature groups, factorization machines and recommendations."""
