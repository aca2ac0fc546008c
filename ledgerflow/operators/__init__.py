"""DataFrame -> DataFrame steps: normalising, matching, numbering, posting, journal, checks, masking, loads."""
