"""Operators for preparing text corpora: filtering, de-duplication, extraction and scoring."""
