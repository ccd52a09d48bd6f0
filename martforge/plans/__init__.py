"""Jobs: each takes a session and a source folder and returns its result DataFrame."""
