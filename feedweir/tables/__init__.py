"""Table storage: catalog tables and incrementally written batch folders."""
