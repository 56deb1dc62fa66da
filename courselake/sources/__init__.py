"""Sources and sinks: landing folders, input tables, lake tables, exports and the web."""
