"""Result sinks: tables, CSV exports and report bundles."""
