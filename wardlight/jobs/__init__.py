"""Batch jobs that read files and tables, apply the transformations in `plans`, and write the results."""
