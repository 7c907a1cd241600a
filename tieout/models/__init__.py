"""Models trained on the feeds and the resolution log: risk, resolution time, orphan linkage and root causes."""
