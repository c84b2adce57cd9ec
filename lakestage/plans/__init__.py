"""Multi-step jobs: staging a dataset with a recipe, and keyed upserts."""
