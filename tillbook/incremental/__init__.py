"""Tables updated incrementally from purchases, by either scheduled or streaming jobs."""
