"""Production flow and paint quality analytics over the full history."""
