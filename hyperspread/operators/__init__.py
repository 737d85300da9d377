"""Relational operators of label spreading: degrees, preparation, spreading, evaluation."""
