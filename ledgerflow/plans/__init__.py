"""Whole jobs. Each takes ``(spark, tables_dir)`` and reads its input tables from that folder."""
