"""File-stream versions of the loading and posting jobs, restartable from a checkpoint."""
