"""End-to-end batch jobs that validate inputs, publish outputs and report metrics."""
