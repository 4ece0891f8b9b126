"""Finding personal data by weak supervision, with built-in functions only; start at `detect`."""
