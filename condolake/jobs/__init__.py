"""Batch jobs that read and write the folders of a lake."""
