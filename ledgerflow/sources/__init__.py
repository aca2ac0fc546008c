"""Readers for the files the feeds arrive in: statement XML, workbooks, text files, CSV, JSON."""
