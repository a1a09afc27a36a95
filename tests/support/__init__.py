"""Test helpers: synthetic input data and slow, pure-Python reference implementations that share no code with the jobs."""
