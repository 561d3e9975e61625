"""Prepare text corpora for language model training: filtering, redaction, scoring and packing.

Operators read only the ``doc_id`` and ``text`` columns of their input DataFrame, so extra columns
never cause name collisions. All operators treat null text as empty and invalid UTF-8 as U+FFFD,
and process texts of any length without truncation.
"""
