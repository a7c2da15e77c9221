"""Generic DataFrame -> DataFrame operators; callers supply columns and rules."""
