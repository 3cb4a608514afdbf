"""Structured Streaming jobs: catch-up loaders and continuously maintained marts.

Every job reads its source as a file stream, keeps a checkpoint of the files
it has processed, and runs with ``trigger(availableNow=True)``: it processes
everything present, then stops. Restarting with the same checkpoint resumes
where it stopped; each micro-batch replaces whole keys in its target, so a
batch that is replayed after a failure writes the same rows again.
"""
