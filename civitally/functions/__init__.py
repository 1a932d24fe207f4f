"""Column expressions shared by every job. None depends on the session time zone."""
