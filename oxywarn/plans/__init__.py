"""End-to-end jobs and studies, composed from the sources, operators and models."""
