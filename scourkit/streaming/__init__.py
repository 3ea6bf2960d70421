"""Structured Streaming versions of the jobs that must stay current while
rows arrive, with checkpoints so a stopped job resumes without loss or
double counting."""
