"""Reports: each takes a session and the warehouse folder and returns a DataFrame."""
