"""Jobs that compose operators: cycles, state, delivery, reports."""
