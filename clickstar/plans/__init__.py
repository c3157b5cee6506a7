"""Multi-step plans: load assignment, star loads, schedule replay, history, scheduled runs."""
