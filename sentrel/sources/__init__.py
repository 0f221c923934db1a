"""Readers and writers: labelled splits, the request log, models and result tables."""
