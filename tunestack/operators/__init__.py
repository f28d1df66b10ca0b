"""Generic DataFrame operators. None of them knows about music tracks."""
