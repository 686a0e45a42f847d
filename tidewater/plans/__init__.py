"""Stage plans: each composes operators into one DataFrame plan."""
