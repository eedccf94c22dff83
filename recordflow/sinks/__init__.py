"""Writers: delimited report files and tables, published atomically."""
