"""Entry points that connect a source, its operators and a sink."""
