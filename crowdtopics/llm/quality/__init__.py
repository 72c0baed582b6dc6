"""Quality filtering with weak supervision, using only built-in DataFrame functions."""
