"""Reports over staged or cleaned order lines, whether read from the warehouse or computed from bronze."""
