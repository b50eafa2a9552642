"""Table-level operators: forecasts, stock, reports, audits and history."""
