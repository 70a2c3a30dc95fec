"""Individual warehouse pipeline steps, each runnable in isolation to inspect its output."""
