"""Schema-validated input readers, and writers for tables, reports and exports."""
