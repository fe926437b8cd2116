"""Stance measurement over forum comments as Spark DataFrame jobs."""
