"""Jobs: each reads the tables it needs from a folder and returns (or writes) a result."""
