"""Ready-to-run jobs and the end-to-end run."""
