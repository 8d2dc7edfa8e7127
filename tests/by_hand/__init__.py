"""Row-by-row reference implementations of the jobs that read responses, using no library code."""
