"""Pipeline health checks and failure recovery tools."""
