"""Batch jobs that read and write stored tables: model runs, test runs and raw table maintenance."""
