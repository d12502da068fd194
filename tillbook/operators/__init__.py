"""Generic distributed operators, independent of the purchases schema."""
