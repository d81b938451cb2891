"""Batch jobs: entry points that read folders or tables and write results to an output folder.

Each output table is a `StoredTable`, so a failed job leaves previous results intact.
"""
