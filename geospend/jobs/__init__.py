"""Restartable batch jobs that read inputs, run the operators and publish their outputs."""
