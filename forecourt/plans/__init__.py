"""Restartable batch jobs that read and write the lake."""
