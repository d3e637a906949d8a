"""End-to-end jobs that combine sources and operators."""
