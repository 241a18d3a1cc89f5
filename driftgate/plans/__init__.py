"""Jobs that connect operators to a source and maintain the output tables."""
