"""Session management, shared storage and execution utilities used by the other packages."""
