"""Jobs over a landing folder and the end-to-end refresh."""
