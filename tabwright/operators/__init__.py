"""DataFrame operators that are independent of storage layout and of any specific table."""
