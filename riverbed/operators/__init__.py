"""Relational and stateful building blocks shared by the jobs."""
