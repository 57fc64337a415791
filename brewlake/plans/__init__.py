"""The brewery directory: layers, reports, sinks and the end-to-end run."""
