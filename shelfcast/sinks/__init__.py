"""Sinks: table loads, CSV reports, keyed snapshots and the publish marker."""
