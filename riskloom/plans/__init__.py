"""End-to-end pipelines for preprocessing, training, model comparison, tuning and updates."""
