"""Operators for preparing text corpora: filtering, de-duplication, archiving, search and mixing."""
