"""Models trained on reviews. Training and scoring run as Spark jobs, and model size does not grow with the data."""
