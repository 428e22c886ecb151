"""End-to-end jobs that span several layers. Each is safe to rerun after an interruption."""
