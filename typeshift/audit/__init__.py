"""Read-only repository audits to run before, during and after a migration."""
