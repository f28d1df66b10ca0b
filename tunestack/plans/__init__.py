"""The track pipeline, composed from the generic operators."""
