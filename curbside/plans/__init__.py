"""Jobs that compose operators with storage reads and writes. Every job is safe to rerun after an interruption."""
