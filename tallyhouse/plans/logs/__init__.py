"""XML event log processing for files exported by servers and messages forwarded by hosts."""
