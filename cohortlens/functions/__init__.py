"""Column helpers: calendar arithmetic, labels and safe numeric expressions."""
