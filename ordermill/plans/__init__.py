"""Jobs that read, write and validate entire layers."""
