"""Jobs that persist state in tables under an output directory. Each can be safely stopped and rerun."""
