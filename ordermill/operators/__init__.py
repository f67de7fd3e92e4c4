"""DataFrame transformations that turn order lines from source files into a validated star schema."""
