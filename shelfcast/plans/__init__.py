"""Multi-step jobs that reload tables and write every report."""
